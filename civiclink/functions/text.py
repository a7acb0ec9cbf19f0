"""Column expressions for the name, keyword and amount rules.

All of these are built-in Spark expressions, so they run inside whole-stage code generation and
never cross into Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two words that mark a donation record, matched case-insensitively anywhere in a line.
DONATION_KEYWORDS = ("donation", "contribution")

# Java regular-expression classes; both are ASCII-only in Spark's regex engine:
# \p{Punct} is !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ and \p{Space} is space, \t, \n, \x0B, \f, \r.
ASCII_PUNCT = r"\p{Punct}"
ASCII_PUNCT_OR_SPACE = r"[\p{Punct}\p{Space}]"

INT32_TEXT = r"^[+-]?[0-9]+\z"
BOM = "\ufeff"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_mentions(columns, keywords=DONATION_KEYWORDS) -> Column:
    """True when any of ``columns``, lower-cased, contains one of ``keywords``.

    The fields are joined with a separator no keyword contains, so a keyword cannot straddle two
    fields, and null fields contain nothing.
    """
    line = F.lower(F.concat_ws("\u0001", *[_col(c) for c in columns]))
    return reduce(lambda a, b: a | b, [line.contains(k) for k in keywords])


def text_mentions(column, keywords=DONATION_KEYWORDS) -> Column:
    """True when one text, lower-cased, contains a keyword; null text is false."""
    low = F.lower(_col(column))
    return F.coalesce(reduce(lambda a, b: a | b, [low.contains(k) for k in keywords]), F.lit(False))


def parse_int32(column) -> Column:
    """The whole text as a signed 32-bit integer, else null.

    Only an optional sign followed by digits parses; Spark's own cast would also accept padding
    spaces, so the pattern guards it.
    """
    c = _col(column)
    return F.when(c.rlike(INT32_TEXT), c.try_cast("int"))


def amount_problem(column) -> Column:
    """Why an amount does not parse: 'empty', 'out_of_range', 'not_integer', or null if it does."""
    c = _col(column)
    return (F.when(c.isNull() | (c == ""), F.lit("empty"))
            .when(c.rlike(INT32_TEXT) & c.try_cast("int").isNull(), F.lit("out_of_range"))
            .when(~c.rlike(INT32_TEXT), F.lit("not_integer")))


def squash(column) -> Column:
    """Lower-cased text without ASCII punctuation and ASCII white space."""
    return F.regexp_replace(F.lower(_col(column)), ASCII_PUNCT_OR_SPACE, "")


def name_tokens(column) -> Column:
    """A name's match tokens: lower-cased, ASCII punctuation removed, right-trimmed, split on
    each single space. Leading or doubled spaces give empty tokens, which count toward n."""
    cleaned = F.rtrim(F.regexp_replace(F.lower(_col(column)), ASCII_PUNCT, ""))
    return F.split(cleaned, " ")


def tokens_needed(tokens) -> Column:
    """Tokens that must occur for a match: max(2, n - 1)."""
    return F.greatest(F.lit(2), F.size(_col(tokens)) - 1).cast("int")


def surname_term(column) -> Column:
    """Lower-cased, trimmed short name cut before its first '(' and trimmed again.

    Null when a '(' has no later ')', since such a name can never match.
    """
    c = _col(column)
    low = F.trim(F.lower(c))
    has_open = F.instr(c, "(") > 0
    well_formed = F.instr(c, ")") > F.instr(c, "(")
    return (F.when(~has_open, low)
            .when(well_formed, F.trim(F.substring_index(low, "(", 1))))


def state_qualifier(column) -> Column:
    """The original text between the first '(' and the first ')', or null."""
    c = _col(column)
    start = F.instr(c, "(")
    end = F.instr(c, ")")
    return F.when((start > 0) & (end > start), F.substring(c, start + 1, end - start - 1))


def roster_key(column) -> Column:
    """A roster name's surname key: lower-cased, trimmed, commas and double quotes removed,
    up to the first space."""
    cleaned = F.translate(F.trim(F.lower(_col(column))), ',"', "")
    return F.substring_index(cleaned, " ", 1)


def strip_bom(column) -> Column:
    """Remove a leading byte-order mark left by a file's first record."""
    return F.regexp_replace(_col(column), "^" + BOM, "")


def composite_label(name, party, state) -> Column:
    """A senator's vote label, 'Surname (P-ST)', where the surname is the name up to its first
    comma (the whole name if none)."""
    return F.concat(F.substring_index(_col(name), ",", 1), F.lit(" ("), _col(party), F.lit("-"),
                    _col(state), F.lit(")"))


def trigrams(column) -> Column:
    """Distinct three-character substrings of a text; empty for texts shorter than three."""
    def grams(c: Column) -> Column:
        n = F.length(c)
        pieces = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(c, i, 3))
        return F.when(n >= 3, F.array_distinct(pieces)).otherwise(F.array().cast("array<string>"))

    # As the variable of a function, the text is worked out once instead of once per piece.
    return F.get(F.transform(F.array(_col(column)), grams), F.lit(0))


def written_date(column, forms: dict[str, str]) -> Column:
    """The real date that a whole text writes in one of ``forms`` (pattern of the text: date format), else null."""
    c = _col(column)
    return F.coalesce(*[F.when(c.rlike(rf"^{shape}\z"), F.try_to_date(c, form)) for shape, form in forms.items()])


def vote_day(column) -> Column:
    """The date of a roll call, written like '3-Jan-2025'."""
    return written_date(column, {"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}": "d-MMM-yyyy"})


def donation_day(column) -> Column:
    """The date of a donation, written like '2025-03-14' or '03/14/2025'."""
    return written_date(column, {"[0-9]{4}-[0-9]{2}-[0-9]{2}": "yyyy-MM-dd", "[0-9]{2}/[0-9]{2}/[0-9]{4}": "MM/dd/yyyy"})
