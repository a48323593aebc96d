r"""Per-row text statistics computed with native Spark expressions.

Words are delimited by ASCII whitespace, which is what ``\s`` matches in Spark regular expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.functions.columns import with_columns_computed_once
from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.expressions import let

REPEAT_WINDOW = 5


def with_statistics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the following counts, all of which are 0 for null or blank text.

    - ``n_words``, ``n_distinct_words`` and ``n_doubled_words`` (words equal to the previous word)
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text
    - ``word_chars``: code points in words, with the subsets ``n_capitals``, ``n_non_letters`` and
      ``n_symbols`` (any of ``#*$%&|<>``)
    - ``n_lines``: non-blank lines, with the subset ``n_dup_lines`` (duplicates of an earlier line)
    """
    passthrough_columns = df.drop("text").columns
    text, words, hashes, lines = map(col, ("text", "words", "hashes", "lines"))
    intermediate_columns = {
        "words": array_remove(split(text, r"\s"), ""),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
        # Strip a-z and whitespace: they make up most of the text and don't affect the character class counts.
        "unusual": regexp_replace(text, r"[a-z\s]+", ""),
    }
    df = with_columns_computed_once(
        df.withColumn("text", sanitize_text()), intermediate_columns
    )
    df = with_columns_computed_once(
        df, {"hashes": transform(words, lambda word: xxhash64(word))}
    )
    is_doubled = zip_with(
        hashes,
        _drop_first(hashes, 1),
        lambda word, next_word: word.eqNullSafe(next_word),
    )
    statistics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count("unusual", lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeat_words(words, hashes),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(hashes)),
        "n_doubled_words": size(array_remove(is_doubled, False)),
        "n_capitals": regexp_count("unusual", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("unusual", lit(r"[^\p{L}\p{M}]")),
    }
    df = with_columns_computed_once(
        df, {name: count.cast("long") for name, count in statistics.items()}
    )
    return df.select(*passthrough_columns, *statistics)


def _count_repeat_words(words: Column, word_hashes: Column) -> Column:
    """Count the words in repeated n-grams. Only candidates with matching hashes are compared as strings."""

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def count_from_hashes(hashes: Column) -> Column:
        packed = transform(
            hashes, lambda value, start: shiftleft(value, 32).bitwiseOR(start)
        )
        candidates = _filter_duplicate_entries(
            packed, lambda entry: shiftright(entry, 32)
        )
        ngrams = transform(
            candidates,
            lambda entry: build_ngram(entry.bitwiseAND(2**32 - 1).cast("int")),
        )
        starts = sort_array(
            _filter_duplicate_entries(ngrams, lambda entry: entry["words"])["start"]
        )
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            let(starts, _count_covered_words)
        )

    return let(_window_hashes(word_hashes), count_from_hashes)


def _window_hashes(hashes: Column, width: int = 1) -> Column:
    """Combine hashes until each covers a full window. Trailing windows are shorter, so they match no other."""
    step = min(width, REPEAT_WINDOW - width)
    if not step:
        return hashes
    combined = let(
        hashes,
        lambda values: zip_with(
            values, _drop_first(values, step), lambda a, b: xxhash64(a, b)
        ),
    )
    return _window_hashes(combined, width + step)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must order them by key."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, i - 1))) | (
                key(entry) == key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), filter_sorted)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)


def _drop_first(values: Column, n: int) -> Column:
    return F.slice(values, n + 1, size(values))
