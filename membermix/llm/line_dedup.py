"""Line-level deduplication across documents, using only built-in Spark functions.

A line's dedup key is the line with surrounding whitespace stripped and ASCII letters lowercased.
Among the documents containing a key, the one with the smallest `doc_id` keeps all its occurrences
and the others drop theirs. Keys are compared by their 128-bit MD5 digest.

A null or empty text counts as one empty line. Rows with the same `doc_id` are treated as one
document and are not deduplicated against each other. Rows with a null `doc_id` are excluded from
deduplication and keep all their lines. Texts can be any length. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    flatten,
    floor,
    getbit,
    length,
    lit,
    map_from_entries,
    map_values,
    md5,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from membermix.llm.corpus import get_shuffle_partitions, checkpoint_to_storage
from membermix.llm.expressions import (
    ascii_lower,
    bind_once,
    split_lines,
    strip_whitespace,
    text_or_empty,
)

_WORD_BITS = 64
_ALL_KEPT_MASK = -1


def build_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return `doc_id`, `text_hash` and `keep_bitmap` for each text that has lines to drop.

    The bitmap maps a word index w to a 64-bit mask, where bit b is set if line 64 * w + b is kept.
    Words whose lines are all kept are omitted to save space. `text_hash` distinguishes texts that
    share an id. Lines whose key has fewer than `min_chars` code points are always kept.

    A very common line (say, in a third of the corpus) would skew one range partition. To avoid
    this, documents are salted by id: first occurrences are found per salt value, then globally
    among the few that remain.
    """
    salt = pmod(xxhash64("doc_id"), lit(get_shuffle_partitions(docs)))
    lines = checkpoint_to_storage(_hash_lines(docs, min_chars)).withColumn(
        "stripe", salt
    )
    flagged_per_salt = checkpoint_to_storage(
        _flag_first_occurrences(lines, "line_hash", "stripe").drop("stripe")
    )
    flagged_globally = _flag_first_occurrences(
        flagged_per_salt.filter("is_first"), "line_hash"
    )
    duplicate_lines = flagged_per_salt.unionByName(flagged_globally).filter(
        "NOT is_first"
    )
    word_index = expr(f"int(position DIV {_WORD_BITS}) AS word")
    keep_mask = expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS})) AS bits")
    bitmap = map_from_entries(sort_array(collect_list(struct("word", "bits"))))
    bitmap_words = duplicate_lines.groupBy("doc_id", "text_hash", word_index).agg(
        keep_mask
    )
    return bitmap_words.groupBy("doc_id", "text_hash").agg(bitmap.alias("keep_bitmap"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each row's `text` to its kept lines, and add `n_lines` and `n_dropped`.

    Existing columns with those names are overwritten; all other columns pass through.
    """
    text = text_or_empty("doc.text")
    join_condition = [
        col("doc.doc_id") == col("map.doc_id"),
        xxhash64(text) == col("map.text_hash"),
    ]
    bitmap = col("map.keep_bitmap")
    kept_lines = bind_once(
        split_lines(text), lambda lines: _filter_lines_by_bitmap(lines, bitmap)
    )
    n_dropped = aggregate(map_values(bitmap), lit(0), _add_unset_bit_count)
    output_columns = {
        "text": when(bitmap.isNull(), col("doc.text")).otherwise(
            array_join(kept_lines, "\n")
        ),
        "n_lines": size(split_lines(text)).cast("long"),
        "n_dropped": coalesce(n_dropped, lit(0)).cast("long"),
    }
    passthrough = docs.drop(*output_columns)
    joined = docs.alias("doc").join(bitmaps.alias("map"), join_condition, "left")
    return joined.select(
        passthrough["*"],
        *(column.alias(name) for name, column in output_columns.items()),
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Drop lines that occur in an earlier document. See `apply_bitmaps` for the output columns."""
    return apply_bitmaps(
        docs, checkpoint_to_storage(build_keep_bitmaps(docs, min_chars))
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_key(key: Column) -> Column:
        return when(length(key) >= min_chars, unhex(md5(ascii_lower(key))))

    line_hashes = transform(
        split_lines(col("text")),
        lambda line: bind_once(strip_whitespace(line), hash_key),
    )
    texts = (
        docs.select("doc_id", "text").dropna().withColumn("text_hash", xxhash64("text"))
    )
    exploded_hashes = posexplode_outer(line_hashes).alias("position", "line_hash")
    return texts.select("doc_id", "text_hash", exploded_hashes).filter(
        "line_hash IS NOT NULL"
    )


def _flag_first_occurrences(lines: DataFrame, *key_cols: str) -> DataFrame:
    """Flag the lines from each key's first document, in one pass over sorted range partitions."""
    window = Window.partitionBy(*key_cols).orderBy("doc_id", "position")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sorted_lines = lines.repartitionByRange(*key_cols).sortWithinPartitions(
        *key_cols, "doc_id", "position"
    )
    return sorted_lines.withColumn(
        "is_first", col("doc_id") == first("doc_id").over(window)
    )


def _filter_lines_by_bitmap(lines: Column, bitmap: Column) -> Column:
    def filter_by_word(word_index: Column) -> Column:
        line_slice = F.slice(lines, word_index * _WORD_BITS + 1, _WORD_BITS)
        bits = coalesce(try_element_at(bitmap, word_index), lit(_ALL_KEPT_MASK))
        return bind_once(
            bits,
            lambda mask: F.filter(line_slice, lambda _, bit: getbit(mask, bit) == 1),
        )

    last_word_index = floor((size(lines) - 1) / _WORD_BITS).cast("int")
    return flatten(transform(sequence(lit(0), last_word_index), filter_by_word))


def _add_unset_bit_count(total: Column, bits: Column) -> Column:
    return total + bit_count(bitwise_not(bits))
