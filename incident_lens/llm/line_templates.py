"""Recurring lines by a template tree, in DataFrame operations only.

The tree has a fixed depth: lines part by their number of tokens (runs between
white space), then by their first tokens, where a token with a digit counts as a variable.  Within a
leaf the tokens of a line are ranked by how many documents carry them at their
place.  The leading ones are its template and the rest are variables, so what
counts as fixed depends on the other tokens of the line and not on the size of
the table.  A template found in several documents is boilerplate: the first
document keeps it, the others lose it.  A long line that recurs word for word
is boilerplate from two documents on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved

VARIABLE = "<*>"
DIGITS = r"[^ 0-9]*[0-9][^ ]*"
#: White space within a line other than one plain space.
GAPS = r" *[\t\x0B\f\r\x{85}\p{Z}&&[^ ]][\t\x0B\f\r\x{85}\p{Z}]*|  +"


def drop_recurring_lines(docs: DataFrame, min_docs: int = 3, min_tokens: int = 3, depth: int = 3,
                         fixed_share: float = 0.7, long_tokens: int = 50, min_chars: int = 20,
                         min_fixed: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines whose template recurs in ``min_docs`` documents or more.

    Lines of more than ``long_tokens`` tokens also go if two documents have the same.
    The document with the smallest id keeps its lines.  Lines of fewer than
    ``min_tokens`` tokens, as in scripts without spaces, count only as a whole
    and from ``min_chars`` characters on.  Repeats within one document stay.  A
    line's template is the ``fixed_share`` of its tokens that most documents
    carry; a line that varies more is its own template, and so is a line whose template would hold fewer than
    ``min_fixed`` tokens beyond the ``depth`` leading ones, since short sentences often begin alike.  Documents with a null id
    keep all their lines.  Every row and all other columns stay as they are:
    null texts stay null, and a text can end up empty.
    """
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    drops = _recurring(docs.select(F.col(id_col).alias("doc"), row.alias("row"), F.col(text_col).alias("text")),
                       min_docs, min_tokens, depth, fixed_share, long_tokens, min_chars, min_fixed)
    # The document stays apart from the helper columns, so any column names are fine.
    rows = docs.select(F.struct(*[F.col(f"`{n}`") for n in docs.columns]).alias("document"), row.alias("row"))
    found, text = rows.join(drops, "row", "left"), F.col("document").getField(text_col)
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("at", i)), "\n")
    return found.select(*[F.when(F.col("at").isNull(), text).otherwise(kept).alias(n) if n == text_col
                          else F.col("document").getField(n).alias(n) for n in docs.columns])


def _recurring(docs: DataFrame, min_docs: int, min_tokens: int, depth: int, fixed_share: float,
               long_tokens: int, min_chars: int, min_fixed: int) -> DataFrame:
    """``row`` and ``at``, the places of the lines to drop."""
    text = F.regexp_replace("text", GAPS, " ")
    lines = docs.select("doc", "row", F.posexplode(F.split(text, "\n")).alias("at", "line")).withColumn("line", F.btrim("line"))
    size = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    first = F.regexp_replace(F.substring_index("line", " ", depth), DIGITS, VARIABLE)
    first = F.when(size >= min_tokens, first).otherwise(F.col("line"))
    lines = lines.filter((size >= min_tokens) | (F.char_length("line") >= min_chars)).select(
        "doc", "row", "at", F.xxhash64(size, first).alias("leaf"), F.xxhash64("line").alias("id"),
        (size > long_tokens).alias("long"), "line")
    # Most leaves lie within one document; counted before the shuffle, they cost one short row each.
    leaves = (lines.groupBy("leaf").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
              .filter("low < high").select("leaf"))
    shared = saved(lines.join(leaves.hint("shuffle_hash"), "leaf"), "lines")

    # Only where the lines of a leaf differ is there a variable to find.
    carriers = shared.select("leaf", "id", "doc").distinct().groupBy("leaf", "id").agg(F.count(F.lit(1)).alias("docs"))
    mixed = (shared.groupBy("leaf").agg(F.min("id").alias("low"), F.max("id").alias("high"))
             .filter("low < high").select("leaf"))
    # Short lines count as a whole.
    wide = F.ceil(fixed_share * F.size(F.split("line", " "))) >= depth + min_fixed
    texts = shared.join(mixed, "leaf").filter(wide).groupBy("leaf", "id").agg(F.min("line").alias("line"))
    masked = F.regexp_replace("line", DIGITS, VARIABLE)
    tokens = saved(texts.join(carriers, ["leaf", "id"])
                   .select("leaf", "id", "docs", F.posexplode(F.split(masked, " ")).alias("place", "token"))
                   .withColumn("token", F.xxhash64("token")), "tokens")
    common = (tokens.groupBy("leaf", "place", "token").agg(F.sum("docs").alias("carried"))
              .filter((F.col("carried") >= min_docs) & (F.col("token") != F.xxhash64(F.lit(VARIABLE))))
              .select("leaf", "place", "token", "carried"))
    # Rarer tokens than these cannot be in a template of enough documents.
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("carried")).alias("rank"), "place", "token")))
    needed = F.ceil(fixed_share * F.col("size")).cast("int")
    templates = (tokens.join(common, ["leaf", "place", "token"]).groupBy("leaf", "id").agg(ranked.alias("ranked"))
                 .join(tokens.groupBy("leaf", "id").agg(F.count(F.lit(1)).alias("size")), ["leaf", "id"])
                 .filter(F.size("ranked") >= needed)
                 .select("leaf", "id", F.xxhash64("leaf", F.slice("ranked", F.lit(1), needed)).alias("template")))

    exact = F.xxhash64("leaf", "id")
    found = (shared.select("leaf", "id", "doc", "row", "at").join(templates, ["leaf", "id"], "left")
             .select(F.coalesce("template", exact).alias("template"), F.lit(min_docs).alias("least"), "doc", "row", "at"))
    same = shared.filter("long").select(exact.alias("template"), F.lit(min(2, min_docs)).alias("least"), "doc", "row", "at")
    found = saved(found.union(same), "templates")
    recurring = (found.select("template", "least", "doc").distinct().groupBy("template", "least")
                 .agg(F.count(F.lit(1)).alias("docs"), F.min("doc").alias("first")).filter(F.col("docs") >= F.col("least")))
    return (found.join(recurring, ["template", "least"]).filter(F.col("doc") != F.col("first"))
            .groupBy("row").agg(F.collect_set("at").alias("at")))
