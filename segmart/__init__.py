"""segmart: feature marts and k-means segmentation of numeric tables on Spark.

The library loads food-product measure data from files and databases, builds
scaled feature marts, fits and scores k-means clusterings, publishes cluster
labels, audits published runs and counts words in text collections.  Every
job is a DataFrame program that runs in the caller's SparkSession.
"""

__version__ = "0.1.0"
