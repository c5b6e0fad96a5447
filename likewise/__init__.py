"""likewise: item-to-item recommendations from user reviews, built on Spark DataFrames.

Reviews go in; the package builds each reviewer's basket of liked businesses,
numbers users and businesses densely, draws reproducible training examples,
trains two embedding tables with a logistic head, finds nearest neighbours by
angle and answers lookup requests in batch or as a stream.

Subpackages:

* ``sources``   -- readers and writers: review JSON, Parquet tables, JDBC,
  JSON artifacts, saved models and versioned table publishing.
* ``functions`` -- column expressions: keyed hashing, vector arithmetic and
  JSON body checks.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs composed from the operators.
* ``streaming`` -- Structured Streaming jobs over the review feed and the
  lookup request log.
"""

__version__ = "0.1.0"
