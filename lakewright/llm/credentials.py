"""Secrets in text: known credential formats, and strings too random to be language.

Everything is a Spark SQL expression of the text column: a scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Credential formats: name, pattern, the group that must be long enough, and its least length.
#: Ends of random-looking runs are fixed by the character class, so their length is in the pattern.
FORMATS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Strings that may be keys, and how many characters a window of them has.
CANDIDATE, WINDOW = r"[A-Za-z0-9+/_=-]{20,}", 20
#: Bits per character that a window needs, by the first class that holds the whole string.
CLASSES = [(r"^[0-9A-Fa-f]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.7), (r"", 3.8)]
#: Windows never reported for their entropy have placeholders or one kind of character only,
ALLOWED = r"(?i)example|placeholder|xxxx|0000|^[A-Z]+$|^[0-9]+$"
#: or are words, in which capitals and digits don't follow letters: they lack this.
UNLIKE_WORDS = r"[0-9]|[A-Za-z][A-Z]"
#: Long strings and texts are cut into pieces of so many characters, which are quick to step through.
PIECE = 256
MASK = "<redacted>"

_SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def _running(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each item of an array; `step` makes it from the state before and the item.

    Appending to an array copies it, so states are gathered in short arrays that are joined in the end.
    """
    kind = F.slice(F.array(start), 1, 0)

    def one(acc, item):
        return _let(step(acc["state"], item), lambda s: F.struct(s.alias("state"), F.concat(acc["out"], F.array(s)).alias("out")))

    def several(acc, part):
        done = F.aggregate(part, F.struct(acc["state"].alias("state"), kind.alias("out")), one)
        return _let(done, lambda d: F.struct(d["state"].alias("state"), F.concat(acc["out"], F.array(d["out"])).alias("out")))

    def parts(all_items):
        size = F.ceil(F.sqrt(F.size(all_items))).cast("int")
        return F.when(F.size(all_items) > 0, _let(size, lambda n: F.transform(F.sequence(F.lit(1), F.size(all_items), n), lambda i: F.slice(all_items, i, n))))

    zero = F.struct(start.alias("state"), F.slice(F.array(kind), 1, 0).alias("out"))
    return F.coalesce(F.aggregate(_let(items, parts), zero, several, lambda acc: F.flatten(acc["out"])), kind)


def _pieces(text: Column, overlap: int = 0) -> Column:
    """A text cut into pieces of PIECE characters, each with up to `overlap` characters of the next."""
    pattern = F.lit(f"(?s)(.{{1,{PIECE}}})(?=(.{{0,{overlap}}}))")
    own, more = (F.regexp_extract_all(text, pattern, F.lit(i)) for i in (1, 2))
    return F.zip_with(own, more, lambda a, b: F.concat(a, b)) if overlap else own


def _found(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost matches: start and end in characters, and the wanted group.

    What stands between the matches gives their places.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), part.alias("part"))
    start = F.struct(*(F.lit(0).cast("bigint").alias(n) for n in ("start", "end")), F.lit("").alias("part"))

    def place(before, row):
        begin = before["end"] + F.length(row["gap"])
        return F.struct(begin.alias("start"), (begin + F.coalesce(F.length(row["whole"]), F.lit(0))).alias("end"), row["part"].alias("part"))

    matches = F.filter(_running(rows, start, place), lambda m: m["part"].isNotNull())
    return F.when(text.rlike(pattern), matches).otherwise(F.slice(F.array(start), 1, 0))


def _format_spans(text: Column) -> Column:
    def spans(rank, kind, pattern, group, least):
        kept = F.filter(_found(text, pattern, group), lambda m: F.length(m["part"]) >= least)
        return F.transform(kept, lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"], F.lit(kind).alias("kind"))).cast(_SPAN)

    return F.concat(*(spans(i, *f) for i, f in enumerate(FORMATS)))


def _weight(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))


def _random_stretch(piece: Column, need: Column) -> Column:
    """First and last end of the windows of a string that are random enough, 0 if none is.

    The counts of a window's characters follow from the window before: one character comes, one
    goes. With n*log2(n) summed over the counts, the Shannon entropy is log2(w) - sum / w.
    """

    def count(char, kept):
        return F.length(kept) - F.length(F.replace(kept, char, F.lit("")))

    def slide(acc, i):
        came, gone = F.substring(piece, i, F.lit(1)), F.when(i > WINDOW, F.substring(piece, i - WINDOW, F.lit(1))).otherwise(F.lit(""))
        kept = F.substring(piece, F.greatest(i - WINDOW + 1, F.lit(1)), F.least(i - 1, F.lit(WINDOW - 1)))

        def change(kept):
            more = _let(count(came, kept), lambda n: _weight(n + 1) - _weight(n))
            less = F.when(gone == "", F.lit(0.0)).otherwise(_let(count(gone, kept), lambda n: _weight(n + 1) - _weight(n)))
            return acc["sum"] + more - less

        def judge(total):
            window = F.substring(piece, i - WINDOW + 1, F.lit(WINDOW))
            high = (i >= WINDOW) & (F.log2(F.lit(float(WINDOW))) - total / WINDOW >= need) & window.rlike(UNLIKE_WORDS) & ~window.rlike(ALLOWED)
            return _let(high, lambda h: F.struct(total.alias("sum"), F.when(h & (acc["first"] == 0), i).otherwise(acc["first"]).alias("first"), F.when(h, i).otherwise(acc["last"]).alias("last")))

        return _let(_let(kept, change), judge)

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("first"), F.lit(0).alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.length(piece)), start, slide)


def _random_spans(text: Column) -> Column:
    """From the first to the last random window of each string that may be a key."""

    def ends(part):
        need = F.coalesce(*(F.when(part.rlike(p), F.lit(bits)) for p, bits in CLASSES))
        each = _let(need, lambda bits: F.transform(_pieces(part, WINDOW - 1), lambda p, i: F.struct((i * PIECE).alias("at"), _random_stretch(p, bits).alias("w"))))
        place = lambda e, end: e["at"] + e["w"][end]
        stretch = lambda e: F.when(F.size(e) > 0, F.struct(place(F.get(e, F.lit(0)), "first").alias("first"), place(F.get(e, F.size(e) - 1), "last").alias("last")))
        return _let(F.filter(each, lambda e: e["w"]["last"] > 0), stretch)

    maybe = F.filter(_found(text, CANDIDATE), lambda m: m["part"].rlike(UNLIKE_WORDS))
    judged = F.filter(F.transform(maybe, lambda m: F.struct(m["start"].alias("start"), ends(m["part"]).alias("w"))), lambda m: m["w"].isNotNull())
    return F.transform(judged, lambda m: F.struct((m["start"] + m["w"]["first"] - WINDOW).alias("start"), F.lit(len(FORMATS)).alias("rank"), (m["start"] + m["w"]["last"]).alias("end"), F.lit("entropy").alias("kind"))).cast(_SPAN)


def secret_spans(text: Column) -> Column:
    """All secrets of a text, by start and kind: array of start, rank, end, kind.

    Places count characters from 0, the end is exclusive. Spans of different kinds may
    overlap. NULL and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(_format_spans(text), _random_spans(text)))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col` and `spans` (see :func:`secret_spans`) of every row. Other columns are ignored."""
    return docs.select(F.col(id_col), secret_spans(F.col(text_col)).alias("spans"))


def _masked(text: Column, spans: Column) -> Column:
    """The text between the spans, with one mask for spans that overlap or touch."""
    start = F.struct(*(F.lit(0).cast("bigint").alias(n) for n in ("begin", "from", "to")))
    # What stands before each span begins where the spans before it end.
    gaps = _running(spans, start, lambda before, s: F.struct(before["to"].alias("begin"), s["start"].alias("from"), F.greatest(before["to"], s["end"]).alias("to")))

    def cut(pieces, begin, end):
        first = F.floor(begin / PIECE).cast("int")
        held = F.slice(pieces, first + 1, F.floor((end - 1) / PIECE).cast("int") - first + 1)
        return F.substring(F.array_join(held, ""), (begin - first * PIECE + 1).cast("int"), (end - begin).cast("int"))

    def join(pieces, gaps):
        kept = F.filter(gaps, lambda g, i: (g["from"] > g["begin"]) | (i == 0))
        before = F.transform(kept, lambda g: F.when(g["from"] > g["begin"], cut(pieces, g["begin"], g["from"])).otherwise(F.lit("")))
        end, size = F.element_at(gaps, -1)["to"], F.length(text)
        return F.array_join(F.concat(before, F.array(F.when(size > end, cut(pieces, end, size)).otherwise(F.lit("")))), MASK)

    return _let(_pieces(text), lambda pieces: _let(gaps, lambda g: join(pieces, g)))


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns, with each secret in the text replaced by MASK.

    Secrets that overlap or touch give one mask. A text without secrets, NULL included, is unchanged.
    """
    text = F.col(text_col)
    return docs.withColumn(text_col, F.transform(F.array(secret_spans(text)), lambda s: F.when(F.size(s) > 0, _masked(text, s)).otherwise(text))[0])
