"""churnwise: customer analytics as Spark DataFrame operators.

Subpackages:

* ``sources``   - declared table schemas, readers and file sinks (JSON reports, CSV exports,
                  versioned tables for upserts).
* ``functions`` - column helpers: label normalisation, replayable hashing, finiteness tests,
                  normal-distribution constants.
* ``operators`` - DataFrame-in, DataFrame-out building blocks: deduplication, as-of features,
                  data quality, A/B statistics, drift monitoring, evaluation metrics, request
                  validation.
* ``models``    - MLlib pipelines: encoding, churn and revenue estimators, training and model
                  selection, scoring, segmentation and attribution.
* ``plans``     - whole jobs over a folder of input tables, each returning a DataFrame.
* ``streaming`` - Structured Streaming jobs: request scoring, event ingest, feature refresh.
"""

__version__ = "0.4.0"
