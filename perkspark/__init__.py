"""perkspark: employee-benefit analytics on Apache Spark.

Raw HR sheets, sport declarations and sport activities are cleaned into an
``employees`` table (silver), scored into a benefits table (gold) holding each
employee's commute bonus and wellbeing days, checked by a data-quality suite,
reported as BI datasets and turned into activity notifications, in batch and
with Structured Streaming. Every operator is a function from DataFrames to
DataFrames built from Spark's own column expressions.
"""

__version__ = "0.1.0"
