import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F

from riskloom.operators import models


def test_forest_keeps_no_node_number_per_loan_and_tree(spark):
    assert not models._forest().getCacheNodeIds()


def _rows(spark, weight="1.0 + 2 * _label"):
    """Made-up rows: the class follows from the first two of nine features."""
    vectors = F.udf(lambda i: Vectors.dense([float(i * (j + 3) * 7919 % 101) for j in range(8)] + [float(i % 2)]), VectorUDT())
    found = spark.range(3000).select("id", vectors("id").alias("features"), F.expr("double(id * 3 * 7919 % 101 + id * 4 * 7919 % 101 > 110)").alias("_label"))
    return found.withColumn("weight", F.expr(weight))
