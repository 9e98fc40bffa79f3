"""Exact duplicates by naming blocks: equal texts, and only those, end with the same integer name.

A text is cut into blocks of a fixed size.  All blocks of all texts are sorted and numbered, so equal
blocks get one integer name.  Adjacent names are then paired and the pairs sorted and numbered in the
same way, until one name per text is left.  Nothing rests on a hash being free of collisions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.row_keys import with_row_keys
from tally.operators.relational import join_group_values
from tally.sources.snapshots import shared_folder

# The characters that don't count when texts are compared: space, tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 4096,
    block_key: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per row of ``docs``: its id and the group of texts equal to its own.

    Columns: ``doc_id``, ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space.  The longest original text stays, then the
    smallest id, a NULL id last; of rows alike in all of that, one stays.  A NULL text counts as
    empty, and empty texts are equal.  Other columns of ``docs`` are not read.  An empty table gives an
    empty result.

    ``block_key`` only decides where blocks meet to be compared; any function of the block gives the
    same groups.
    """
    shared_folder(docs.sparkSession)
    original = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.char_length(original).alias("n_chars"),
        without_white_space(original).cast("binary").alias("body"),
    )
    blocks = _named_blocks(texts, block_bytes, block_key).checkpoint()
    names = _names_of_texts(blocks)
    info = blocks.where("position = 0").select("row", "doc_id", "n_chars", "text_sha256")
    members = names.join(info, "row").select(
        "size", "name", "doc_id", "text_sha256", "row",
        F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row")).alias("rank"),
    )
    groups = members.groupBy("size", "name").agg(
        F.min("rank").alias("first"), F.count(F.lit(1)).alias("group_size")
    )
    return join_group_values(members, groups, ["size", "name"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, by the order of :func:`duplicate_groups`.

    Each row is judged by its own text, also where rows share an id or have none.
    """
    rows = with_row_keys(docs)
    doc_id = F.col("row")[id_col]
    key = F.struct(doc_id.isNull().alias("missing"), doc_id.alias("id"), "row_key")
    groups = duplicate_groups(rows.select(key.alias("key"), F.col("row")[text_col].alias("text")), "key", "text")
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id.row_key").alias("row_key"))
    return rows.join(dropped, "row_key", "left_anti").select("row.*")


def _named_blocks(texts: DataFrame, block_bytes: int, block_key: Callable[[Column], Column]) -> DataFrame:
    """``(row, position, blocks, left, right)`` per block, and each text's own values at position 0.

    ``(left, right)`` identify the block's content: its key, and its place in the sorted list of
    different contents that share this key, which is 0 unless keys clash.  The contents travel once,
    reduced to one copy per task.
    """
    count = F.greatest(F.ceil(F.octet_length("body") / block_bytes).cast("int"), F.lit(1))
    cut = F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.substring(F.col("body"), i * block_bytes + 1, F.lit(block_bytes)),
    )
    contents = texts.select(F.explode(cut).alias("block")).select(block_key("block").alias("left"), "block")
    # With 64-bit keys about n * n / 2**65 of n different blocks clash: hundreds among 10**11.
    clashes = (
        contents.groupBy("left")
        .agg(F.array_sort(F.collect_set("block")).alias("contents"))
        .where(F.size("contents") > 1)
        .select(F.col("left").alias("_left"), F.posexplode("contents").alias("right", "_block"))
    )
    placed = (
        texts.withColumn("row", F.monotonically_increasing_id())
        .select(
            "row", "doc_id", "n_chars", F.sha2("body", 256).alias("text_sha256"),
            count.alias("blocks"), F.posexplode(cut).alias("position", "block"),
        )
        .withColumn("left", block_key("block"))
    )
    here = F.col("position") == 0
    return placed.join(
        F.broadcast(clashes), (F.col("left") == F.col("_left")) & (F.col("block") == F.col("_block")), "left"
    ).select(
        "row", "position", "blocks", "left", F.coalesce("right", F.lit(0)).cast("long").alias("right"),
        "doc_id", F.when(here, F.col("n_chars")).alias("n_chars"),
        F.when(here, F.col("text_sha256")).alias("text_sha256"),
    )


def _names_of_texts(blocks: DataFrame) -> DataFrame:
    """``(row, size, name)``: two texts are equal when both ``size`` (in blocks) and ``name`` are."""
    longest = blocks.agg(F.max("blocks")).first()[0] or 1
    state = blocks.select("row", "position", F.col("blocks").alias("size"), "blocks", "left", "right")
    finished = None
    while True:
        state = _name_pairs(state).checkpoint()
        whole = state.where("blocks = 1").select("row", "size", "name")
        finished = whole if finished is None else finished.union(whole)
        if longest == 1:
            return finished
        longest = (longest + 1) // 2
        even = F.col("position") % 2 == 0
        state = (
            state.where("blocks > 1")
            .groupBy("row", F.floor(F.col("position") / 2).alias("position"))
            .agg(
                F.max("size").alias("size"),
                F.ceil(F.max("blocks") / 2).alias("blocks"),
                F.max(F.when(even, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )


def _name_pairs(state: DataFrame) -> DataFrame:
    """Replace each pair ``(left, right)`` by its number in the sorted list of different pairs."""
    numbered = (
        state.select("left", "right").distinct().orderBy("left", "right")
        .withColumn("name", F.monotonically_increasing_id())
    )
    return join_group_values(state, numbered, ["left", "right"]).drop("left", "right")
