"""Synthetic data and reference implementations for testing the corpus operators."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names of the operators' intermediate and output columns.
CLASHING_NAMES = (
    "block component_id content document epoch file fingerprint group kept key length license n node others owner "
    "place rank root run salt score size slot spans start taken token_ids vector weight window word"
).split()


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame, adding any missing `CLASHING_NAMES` columns to expose name collisions."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    extra_columns = {
        name: lit("extra") for name in CLASHING_NAMES if name not in struct.names
    }
    return spark.createDataFrame(table, struct).withColumns(extra_columns)


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es or nt ea ti ción é ß".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    sizes = Counter(
        df.withColumn("partition", spark_partition_id())
        .toArrow()["partition"]
        .to_pylist()
    )
    return max(sizes.values()) / sizes.total()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
