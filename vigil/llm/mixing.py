"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its share of the rows wanted, over the
rows it has. Each document is then repeated a Poisson number of times with that
mean, found by inverting the distribution at a uniform number that the
document's id and the seed determine. So documents need no coordination, a
rerun gives the same mixture, and the sizes come out near their targets: for a
source with n rows wanted, within a few times the square root of n.

All rows are dealt out and sorted by a hash of id and copy number: a global
shuffle in which no task depends on the size of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.text import broadcast_if_small, unused_name
from vigil.operators.components import stored

STEP_RATE = 16  # higher means are drawn as a sum of Poisson numbers with at most this mean
BROADCAST_SOURCES = 10_000  # a source's row has under 1 KB


def _cumulative(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson number, up to a rest below 1e-12."""
    first = F.exp(-rate)
    start = F.struct(first.alias("p"), F.array(first).alias("below"))
    last = F.ceil(rate + 10 * F.sqrt(rate) + 12).cast("int")

    def add(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * rate / k
        return F.struct(p.alias("p"), F.array_append(so_far["below"], F.element_at(so_far["below"], -1) + p).alias("below"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["below"])


def source_rates(
    docs: DataFrame,
    source_col: str = "source",
    weights: dict[str | None, float] | None = None,
    temperature: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """``(source, n_rows, rate)``: the mean number of times to repeat each source's rows.

    ``weights`` gives the target share of each source (in any unit; ``None`` names
    the rows without a source, sources it leaves out get nothing). Without it, a
    source of n rows weighs ``n ** temperature``: below 1, small sources gain.
    The mixture has ``epochs`` times as many rows as ``docs``.
    """
    sizes = stored(docs.groupBy(F.col(f"`{source_col}`").alias("source")).agg(F.count(F.lit(1)).alias("n_rows")))
    if weights is None:
        weight = F.pow("n_rows", F.lit(float(temperature)))
    else:
        if any(value < 0 for value in weights.values()):
            raise ValueError("weights must not be negative")
        named = [F.lit(x) for name, value in weights.items() if name is not None for x in (str(name), float(value))]
        known = F.create_map(*named)[F.col("source").cast("string")] if named else F.lit(None).cast("double")
        weight = F.when(F.col("source").isNull(), F.lit(float(weights.get(None, 0)))).otherwise(F.coalesce(known, F.lit(0.0)))
    sizes = sizes.withColumn("weight", weight)
    rows, total = sizes.agg(F.sum("n_rows"), F.sum("weight")).first()
    if rows and not total:
        raise ValueError("no source of the table has a weight above 0")
    return sizes.select("source", "n_rows", (F.lit(epochs * (rows or 0) / (total or 1)) * F.col("weight") / F.col("n_rows")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: dict[str | None, float] | None = None,
    temperature: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    copy_col: str | None = None,
) -> DataFrame:
    """``docs`` with each row repeated by its source's rate, in random order.

    See :func:`source_rates` for the parameters. Columns stay as they are;
    ``copy_col`` names an added column that numbers a row's copies from 1. Rows
    without a source are a source of their own. Rows that share an id are
    repeated equally often; a row without an id draws by its text. An empty table
    gives an empty mixture.
    """
    rates = source_rates(docs, source_col, weights, temperature, epochs).where("rate > 0")
    steps = F.ceil(F.col("rate") / STEP_RATE)
    rates = stored(rates.select("source", steps.alias("steps"), _cumulative(F.col("rate") / steps).alias("below")))

    source, below, n_steps = (unused_name(docs, name) for name in ("mix_source", "mix_below", "mix_steps"))
    rates = broadcast_if_small(rates, BROADCAST_SOURCES).toDF(source, n_steps, below)
    # Only a row without an id has its text hashed.
    name = F.coalesce(F.col(f"`{id_col}`").cast("string"), F.sha2(F.col(f"`{text_col}`").cast("binary"), 256))

    def draw(step: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), name, step), 11) / F.lit(float(2**53))
        return F.size(F.filter(F.col(below), lambda p: p <= uniform))

    repeats = F.aggregate(F.sequence(F.lit(1).cast("long"), F.col(n_steps)), F.lit(0), lambda n, step: n + draw(step))
    copy = copy_col or unused_name(docs, "mix_copy")
    order = unused_name(docs, "mix_order")
    return (
        docs.join(rates, F.col(f"`{source_col}`").eqNullSafe(F.col(source)))
        .withColumn(copy, repeats)
        .where(F.col(copy) > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
        .withColumn(order, F.xxhash64(F.lit(seed), F.col(copy), name))
        .repartition(order)
        .sortWithinPartitions(order)
        .select(*[F.col(f"`{c}`") for c in docs.columns], *([copy_col] if copy_col else []))
    )
