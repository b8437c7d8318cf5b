"""Second-order large-margin classification on Spark DataFrames.

The model scores one feature vector ``x`` as ``xᵀ A x + b`` (quadratic layout) or
a pair ``(x1, x2)`` as ``x1ᵀ A x2 + b`` (paired layout).  The package covers the
work around that model at cluster scale: merging raw deliveries, validation,
reproducible splitting, scaling, distributed training, batch and streaming
scoring, threshold curves and classification reports, and model storage.

Subpackages:

* ``sources``   -- table readers with declared schemas, model storage, generators
* ``functions`` -- column expressions (hash uniforms, labels, scores, days)
* ``operators`` -- reusable DataFrame operators (merging, validation, scaling,
  scoring, hinge aggregates, descent, curves, metrics)
* ``plans``     -- named jobs that read the tables and return one DataFrame each
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
