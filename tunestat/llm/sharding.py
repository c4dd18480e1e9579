"""Shards along a Hilbert curve, so that files can be skipped by any of several dimensions.

Each dimension is quantised to a few bits; the cells lie on a Hilbert curve,
which keeps neighbours in space close together in order. Rows are sorted along
the curve and cut into runs of equal length. All work is done by Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..workspace import new_run_dir


def curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """Digits and next states of the curve for every state and cell.

    A state is the corner where the curve enters a cube and the axis along
    which it leaves; within a cube the cells follow a Gray code.
    """
    size = 1 << dims
    wrap = lambda bits, by: (bits << by % dims | bits >> (dims - by % dims)) & (size - 1)
    gray = [i ^ i >> 1 for i in range(size)]
    entry = [0] + [gray[2 * ((i - 1) // 2)] for i in range(1, size)]
    ones = lambda i: ((i + 1) & ~i).bit_length() - 1
    axis = [0] + [ones(i if i % 2 else i - 1) % dims for i in range(1, size)]
    digits, states = [], []
    for corner in range(size):
        for way in range(dims):
            for cell in range(size):
                digit = gray.index(wrap(cell ^ corner, dims - (way + 1) % dims))
                digits.append(digit)
                states.append((corner ^ wrap(entry[digit], way + 1)) * dims + (way + axis[digit] + 1) % dims)
    return digits, states


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """The place on the curve of integer coordinates of ``bits`` bits each; ``bits`` times dimensions up to 62."""
    dims = len(cells)
    digits, states = (F.lit(table) for table in curve_steps(dims))

    def descend(done: Column, bit: Column) -> Column:
        cell = sum((F.call_function("shiftright", c, bit).bitwiseAND(F.lit(1)) * (1 << i)
                    for i, c in enumerate(cells)), F.lit(0))
        at = (done["state"] * (1 << dims) + cell + 1).cast("int")
        return F.struct((done["place"] * (1 << dims) + F.element_at(digits, at)).alias("place"),
                        F.element_at(states, at).cast("int").alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).alias("state"))
    return F.aggregate(F.lit(list(range(bits - 1, -1, -1))), start, descend)["place"]


def in_order(spark: SparkSession, rows: DataFrame, order: list[str | Column], label: str) -> DataFrame:
    """``rows`` with their ``rank`` in this order, from 0, and their ``total``.

    The sorted rows are written once to the shared folder, and their ranks come
    from the row count of each written part.
    """
    folder = new_run_dir(spark, label)
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .select(F.struct("*").alias("own"), F.monotonically_increasing_id().alias("at")).write.parquet(folder))
    written = (spark.read.parquet(folder)
               .select("own", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND(F.lit((1 << 33) - 1)).alias("at")))
    parts = written.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"),
                           F.sum("size").over(Window.partitionBy()).alias("total"))
    return written.join(offsets, "part").select("own.*", (F.col("before") + F.col("at")).alias("rank"), "total")


def with_named_cells(spark: SparkSession, rows: DataFrame, names: list[str], bits: int = 8) -> DataFrame:
    """``rows`` with ``<name>_cell`` for each of ``names``: where its value stands among all values in sorted order.

    Neighbouring names get neighbouring cells, so the smallest and largest name
    of a shard say much about what it holds. Null comes first. A column that
    is already called ``<name>_cell`` is replaced.
    """
    for name in names:
        placed = in_order(spark, rows.select(F.col(name).alias("name")).distinct(), ["name"], "sorted-names")
        cells = placed.select("name", F.expr(f"int(rank * {1 << bits} div total)").alias(f"{name}_cell"))
        whole = rows.drop(f"{name}_cell").select(F.struct("*").alias("row"))
        rows = (whole.join(cells, F.col("row").getField(name).eqNullSafe(F.col("name")), "left")
                .select("row.*", f"{name}_cell"))
    return rows


def sized_cell(value: Column, bits: int) -> Column:
    """A cell for a size from 0 to 2^32 on a logarithmic scale; null counts as 0."""
    level = F.floor(F.log2(F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)) + 1) * ((1 << bits) / 32))
    return F.least(level, F.lit((1 << bits) - 1)).cast("int")


def hilbert_shards(spark: SparkSession, rows: DataFrame, cells: list[Column], ties: list[str], shards: int,
                   bits: int = 8) -> DataFrame:
    """``row, shard, slot``: every row with its shard and its place there, both from 0.

    Shards are runs along the curve whose row counts differ by one at most;
    with fewer rows than shards, some are empty. ``ties`` order the rows of a
    cell. The input row is returned as one struct, so its column names cannot
    clash.
    """
    keyed = rows.select(F.struct("*").alias("row"), hilbert_index(cells, bits).alias("place"))
    ranked = in_order(spark, keyed, ["place", *(F.col("row").getField(t) for t in ties)], "hilbert-order")
    return (ranked.withColumn("shard", F.expr(f"int(rank * {shards} div total)"))
            .select("row", "shard", F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows as one folder for each shard, in curve order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .select("row.*", F.col("shard").alias("_shard")).write.partitionBy("_shard").parquet(path))
