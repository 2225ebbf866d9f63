"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points of the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham space
# mark, en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def strip_unicode_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner spaces."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def normalize_category(col: Column) -> Column:
    """Stripped, upper-cased (full Unicode rules) category; empty text becomes null."""
    return F.nullif(F.upper(strip_unicode_space(col)), F.lit(""))


def is_blank(col: Column) -> Column:
    """True for non-null text that is empty once outer white space is removed."""
    return col.isNotNull() & (strip_unicode_space(col) == F.lit(""))
