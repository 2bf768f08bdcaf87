"""A uniform shuffle into shards of exact size, by a hypergeometric communication matrix.

How many rows each input partition gives to each shard, in a uniformly random
permutation, follows a multivariate hypergeometric law. So those counts are drawn first,
as a matrix whose sums are the partition sizes and the shard sizes. Then every partition
permutes its rows locally and deals them out by the counts, rows move once, and every
shard permutes what it got. Only DataFrame functions are used, and no total sort.

The matrix depends on the number of partitions and shards alone. It is drawn in two steps,
first for groups of partitions and then within each group, so that the second runs in
parallel. Shards of more than `block_rows` rows are split into blocks with exact sizes of
their own, so that no task holds a whole large shard.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.tables import others, read
from churnwise.operators.quantiles import checkpointed

#: Partitions whose rows of the matrix are drawn in one task.
GROUP = 256
#: The largest communication matrix, in cells, that is sent to every task rather than joined by a shuffle.
BROADCAST_CELLS = 1 << 20


def _random(*parts: Column | str) -> Column:
    """A uniform number in [0, 1) that depends on `parts` only."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def hypergeometric(marked: Column, rest: Column, draws: Column, key: Column) -> Column:
    """How many of `draws` rows are marked, drawn without replacement from `marked` and `rest` ones.

    Walks over the possible counts within 12 standard deviations of the mean, with weights from the ratio of
    neighbouring probabilities, and keeps each count with its share of the weight so far.
    """
    total = marked + rest
    mean = draws * (marked / F.greatest(total, F.lit(1)))
    reach = 12 * F.sqrt(mean * (rest / F.greatest(total, F.lit(1)))) + 12
    least = F.greatest(F.lit(0).cast("long"), draws - rest, F.floor(mean - reach).cast("long"))
    most = F.greatest(least, F.least(marked, draws, F.ceil(mean + reach).cast("long")))

    def step(state: Column, count: Column) -> Column:
        before = count - 1
        ratio = (marked - before) * (draws - before) / (F.greatest(count, F.lit(1)) * F.greatest(rest - draws + count, F.lit(1)).cast("double"))
        weight = F.when(count == least, F.lit(1.0)).otherwise(state["weight"] * ratio)
        weights = state["weights"] + weight
        taken = F.when(_random(key, count) * weights < weight, count).otherwise(state["taken"])
        return F.struct(weight.alias("weight"), weights.alias("weights"), taken.alias("taken"))

    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("weights"), least.alias("taken"))
    return F.aggregate(F.sequence(least, most), start, step, lambda state: state["taken"])


def communication_matrix(sizes: Column, room: Column, key: Column) -> Column:
    """An array of one array per entry of `sizes`: how many of its rows go to each entry of `room`.

    Rows sum to `sizes`, columns to `room`; both arrays of bigint must have the same sum.
    """
    counts = "array<bigint>"

    def draw_row(size: Column, room: Column, place: Column) -> Column:
        def draw(state: Column, shard: Column) -> Column:
            free = F.element_at(room, shard)
            after = state["free"] - free
            n = hypergeometric(free, after, state["left"], F.xxhash64(key, place, shard))
            return once(n, lambda n: F.struct((state["left"] - n).alias("left"), after.alias("free"),
                                              F.concat(state["row"], F.array(n)).alias("row")))

        free = F.aggregate(room, F.lit(0).cast("long"), lambda a, b: a + b)
        start = F.struct(size.alias("left"), free.alias("free"), F.array().cast(counts).alias("row"))
        return F.aggregate(F.sequence(F.lit(1), F.size(room)), start, draw, lambda state: state["row"])

    def add_row(state: Column, size: Column) -> Column:
        row = draw_row(size, state["room"], F.size(state["rows"]))
        return once(row, lambda r: F.struct(F.zip_with(state["room"], r, lambda a, b: a - b).alias("room"),
                                            F.concat(state["rows"], F.array(r)).alias("rows")))

    start = F.struct(room.alias("room"), F.array().cast(f"array<{counts}>").alias("rows"))
    return F.aggregate(sizes, start, add_row, lambda state: state["rows"])


def shuffled_into_shards(rows: DataFrame, shards: int, seed: int = 0, block_rows: int = 4_000_000) -> DataFrame:
    """`rows` with `shard` (0 to `shards` - 1) and `slot`, its place in the shard without gaps from 0.

    All orders are equally likely, and shards differ by one row at most. Equal rows are told apart by their place
    in the input. An empty table stays empty; fewer rows than shards leave shards empty. Existing columns
    `shard` and `slot` are replaced.
    """
    kept = others(rows.columns, ("shard", "slot"))
    # The permuted place within a partition is stored, so every later read deals the same rows out the same way.
    content = F.xxhash64(F.lit(seed), *kept)
    # The caller's columns travel in one struct, so no name of theirs can meet one used here.
    permuted = checkpointed(rows.select(F.struct(*rows.columns).alias("row"), content.alias("_order")).sortWithinPartitions("_order")
                            .withColumn("_at", F.monotonically_increasing_id())
                            .withColumn("_again", F.xxhash64(F.lit(seed + 1), "_order", "_at")))
    partition = F.shiftright("_at", 33)
    sizes = permuted.groupBy(partition.alias("_part")).agg(F.count("*").alias("n"))
    total, parts = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    blocks = shards * (total // (shards * block_rows) + 1)  # every shard has the same number of blocks

    # Sizes of shards, then of their blocks: equal but for the remainder, which goes to the first ones.
    per = blocks // shards
    room = [total // shards + (s < total % shards) for s in range(shards)]
    room = [n // per + (b < n % per) for n in room for b in range(per)]
    starts = [sum(room[b // per * per : b]) for b in range(blocks)]

    numbered = sizes.groupBy(F.floor(F.col("_part") / GROUP).alias("group")).agg(
        F.sort_array(F.collect_list(F.struct("_part", "n"))).alias("parts"), F.sum("n").alias("n"))
    groups = numbered.agg(F.sort_array(F.collect_list(F.struct("group", "n", "parts"))).alias("groups"))
    drawn = groups.select("groups", communication_matrix(
        F.col("groups.n"), F.lit(room).cast("array<bigint>"), F.lit(seed)).alias("rooms"))
    drawn = drawn.select(F.explode(F.arrays_zip("groups", "rooms")).alias("g")).select("g.groups.group", "g.groups.parts", "g.rooms")
    if parts > GROUP:
        drawn = drawn.repartition("group")
    matrix = drawn.select("parts", communication_matrix(F.col("parts.n"), F.col("rooms"), F.xxhash64(F.lit(seed), "group")).alias("rows"))
    matrix = matrix.select(F.explode(F.arrays_zip("parts", "rows")).alias("p")).select(F.col("p.parts._part").alias("_part"), F.col("p.rows").alias("_counts"))
    upto = F.aggregate("_counts", F.array(F.lit(0).cast("long")), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
    matrix = matrix.select("_part", F.slice(upto, 2, blocks).alias("_upto"))
    if parts * blocks <= BROADCAST_CELLS:
        matrix = F.broadcast(matrix)

    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    dealt = permuted.withColumn("_part", partition).join(matrix, "_part")
    dealt = dealt.withColumn("_block", F.size(F.filter("_upto", lambda end: end <= place))).drop("_upto")
    within = F.row_number().over(Window.partitionBy("_block").orderBy("_again", "_at")) - 1
    start = F.element_at(F.lit(starts).cast("array<bigint>"), F.col("_block") + 1)
    return dealt.select(*[F.col("row")[c].alias(c) for c in kept], F.floor(F.col("_block") / per).cast("int").alias("shard"), (start + within).alias("slot"))


def document_shards(spark: SparkSession, base: str, shards: int = 24) -> DataFrame:
    """Per document: size and checksum of its text, and its place in one of `shards` equally filled shards."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffled_into_shards(read(spark, base, "documents", "doc_id", "text"), shards).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
