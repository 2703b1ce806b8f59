"""String helpers for comma-separated lists, keywords, tokenization, percentages and JSON."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both classes are ASCII-only in the JVM: non-ASCII letters match \W, and non-ASCII spaces do not
# match \s.
NON_WORD = r"\W+"
WHITE_SPACE = r"\s+"


def tokens(text: Column | str, separator: str) -> Column:
    """Split ``text`` on the ``separator`` regex and return the non-empty tokens unmodified."""
    return F.array_remove(F.split(text, separator), "")


def list_items(text: Column | str) -> Column:
    """Split a comma-separated list into non-empty items, without trimming or deduplicating."""
    return tokens(text, ",")


def item_set(text: Column | str) -> Column:
    """Deduplicate and sort a comma-separated list, so equal sets produce equal arrays."""
    return F.sort_array(F.array_distinct(list_items(text)))


def fingerprint(items: Column | str) -> Column:
    """Hash an array's items into a fixed-length SHA-256 join key."""
    return F.unhex(F.sha2(F.array_join(items, ","), 256))


def normal_keyword(text: Column | str) -> Column:
    """Normalize a search keyword by trimming spaces and lowercasing ASCII letters."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def percent_sql(numerator: str, denominator: str) -> str:
    """Build a SQL expression that formats a ratio of counts as a percentage, such as ``7.50%``.

    Uses half-even rounding. The arithmetic is decimal because a double cannot distinguish an
    exact tie from a near tie.
    """
    ratio = f"bround(CAST({numerator} AS DECIMAL(18, 0)) / ({denominator}), 4)"
    return f"concat(CAST(100 * {ratio} AS DECIMAL(22, 2)), '%')"


def counts_json(label_col: str, count_col: str, order: str) -> Column:
    """Aggregate a small group into a JSON array like ``[{"4":27},{"1":26}]``, sorted by ``order``.

    Zero counts are omitted. Returns null if no entries remain.
    """
    entry = F.struct(
        F.col(order).alias("order"), F.col(label_col).alias("label"), count_col
    )
    entries = F.sort_array(F.collect_list(F.when(F.col(count_col) != 0, entry)))
    objects = F.transform(
        entries, lambda item: F.create_map(item["label"], item[count_col])
    )
    return F.when(F.size(entries) > 0, F.to_json(objects))
