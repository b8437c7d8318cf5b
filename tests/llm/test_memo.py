"""What workers remember of words."""

import numpy as np

from quadmargin.llm.language import LanguageModel, _vocabulary, _WordScores
from quadmargin.llm.memo import WordMemo
from quadmargin.llm.pieces import default_model


def test_memories_of_two_operators_do_not_add_up():
    size = len(_vocabulary(default_model())[1]) + 1
    scores, lengths = _WordScores(LanguageModel(["en"], np.full((size, 1), 1 / size), default_model())), WordMemo(len)
    scores.learn({"some", "words"})
    assert lengths["word"] == 4 and not scores.rows and not len(scores.table)
    scores.learn({"some"})
    assert len(scores.total(["some"])) == 1 and not lengths
    assert lengths["word"] == 4
