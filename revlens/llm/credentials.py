"""Find credentials in texts, linking the parts of multipart ones.

Three kinds of match stand on their own: an assignment of a long value to a
password-like name, an access key id, and a long run of hexadecimal digits.
Three weaker kinds are too common alone: a 40-character key, a short assigned
value, and the address of a service.  They are reported only where they are
linked to the parts that complete them: an access id for a key or a short value,
and an access id with a secret for an address.  An address completes a key or a
short value only where both stand in lines laid out as settings, a name and its
value alone; prose often mentions an address near a word like "secret".

Parts are linked if they stand on different lines of one block, however long
it is; blank lines part blocks.  That holds for settings with comments between
them.  A long line has no such layout: parts on one line, like parts of
different blocks, are linked if at most ``reach`` characters lie between them.

Everything runs as built-in DataFrame functions.  Texts are split at the
matches, and the lengths and lines of the pieces add up to positions.  Parts
are linked by windows over each text's parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NAMES = r"(password|passwd|secret|token|api_?key)"
_IS = r"""["']?\x20*[:=]\x20*["']?"""
#: Kind, pattern, and the group whose length (at least, at most) decides.
KINDS = [
    ("assign", "(?i)" + _NAMES + _IS + "([A-Za-z0-9+/_.=-]+)", 2, 12, None),
    ("access", "AKIA[A-Z0-9]+", 0, 18, None),
    # The same as runs of any length of which the short ones are dropped.
    ("hex", "[0-9a-f]{16,}", 0, 16, None),
    ("key", "(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40, None),
    ("short", "(?i)" + _NAMES + _IS + "([A-Za-z0-9+/_.=-]+)", 2, 6, 11),
    ("endpoint", r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?", 0, 12, None),
]
STRONG = ("assign", "access", "hex")
REACH = 200
PLACEHOLDER = "[REDACTED]"


_PART = "array<struct<kind:int,nth:int,step:int,size:int,fits:boolean,lines:int,breaks:int,setting:boolean>>"
#: Blank lines; no match holds a line break, so every kind counts the same ones.
_BREAK = r"\n(?:[\x20\t\r]*\n)+"
#: What a settings line holds before a match that includes its name, before any other, and after a match.
_INDENT = r"""[\x20\t]*(?:export\x20+)?["']?[A-Za-z0-9_.-]*"""
_NAMED = _INDENT + r"""(?<=[A-Za-z0-9])["']?\x20*[:=]\x20*["']?"""
_REST = r"""^(?:[/?#][^\s"']*)?["']?[\x20\t,;]*(?:\r?\n|$)"""


def _matches(text: Column, number: int) -> Column:
    """All matches of one kind with their ``step``, ``lines`` and ``breaks`` from the end of the match before."""
    _, pattern, group, least, most = KINDS[number]
    lead = (_INDENT if group else _NAMED) + "$"
    whole, decides = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    before = F.split(text, pattern, -1)

    def part(hit: Column, i: Column) -> Column:
        n = F.length(F.get(decides, i))
        gap = F.get(before, i)
        return F.struct(
            F.lit(number).alias("kind"),
            i.alias("nth"),
            (F.length(gap) + F.length(hit)).alias("step"),
            F.length(hit).alias("size"),
            (n.between(least, most) if most else n >= least).alias("fits"),
            (F.length(gap) - F.length(F.replace(gap, F.lit("\n"), F.lit("")))).alias("lines"),
            F.regexp_count(gap, F.lit(_BREAK)).alias("breaks"),
            ((gap.rlike(r"\n" + lead) | ((i == 0) & gap.rlike("^" + lead))) & F.get(before, i + 1).rlike(_REST)).alias("setting"),
        )

    return F.when(text.rlike(pattern), F.transform(whole, part)).otherwise(F.array().cast(_PART))


def text_key(text_col: str) -> Column:
    """Tells texts under one id apart."""
    return F.xxhash64(F.col(text_col))


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """``(<id_col>, text_key, spans)`` for every text with at least one credential.

    ``spans`` lists ``(start, kind, kind_name, end)`` in order; positions count
    characters from 0, ends exclusive.  Weak candidates inside a strong match
    are left out.  Null and empty texts have no spans.  Rows with the same id
    and text give one row; the same id with another text gives its own.
    """
    rows = Window.partitionBy("id", "key")
    so_far = Window.partitionBy("id", "key", "kind").orderBy("nth")
    parts = (
        docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("key"), F.concat(*[_matches(F.col(text_col), k) for k in range(len(KINDS))]).alias("parts"))
        .where(F.size("parts") > 0)
        .dropDuplicates(["id", "key"])
        .select("id", "key", F.explode("parts").alias("p"))
        .select("id", "key", "p.*")
        .withColumn("end", F.sum("step").over(so_far).cast("int"))
        .withColumn("line", F.sum("lines").over(so_far))
        .withColumn("block", F.sum("breaks").over(so_far))
        .withColumn("start", F.col("end") - F.col("size"))
        .where("fits")
    )
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    parts = parts.withColumn("kind_name", F.get(names, F.col("kind")))
    strong = F.col("kind_name").isin(*STRONG)
    before = rows.orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = rows.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)

    def nearby(*kinds: str, setting: bool = False) -> Column:
        one = F.col("kind_name").isin(*kinds) & (F.col("setting") if setting else F.lit(True))
        in_block, on_line = (F.count(F.when(one, 1)).over(Window.partitionBy("id", "key", c)) for c in ("block", "line"))
        reached = F.max(F.when(one, F.col("end"))).over(before) >= F.col("start") - reach
        reaches = F.min(F.when(one, F.col("start"))).over(after) <= F.col("end") + reach
        return (in_block > on_line) | F.coalesce(reached, F.lit(False)) | F.coalesce(reaches, F.lit(False))

    covered = F.max(F.when(strong, F.col("end"))).over(before)
    linked = (
        F.when(F.col("kind_name") == "endpoint", nearby("access") & nearby("assign", "hex", "key", "short"))
        .otherwise(nearby("access") | (F.col("setting") & nearby("endpoint", setting=True)))
    )
    reported = parts.withColumn(
        "reported", strong | (linked & (F.coalesce(covered, F.lit(0)) <= F.col("start")))
    ).where("reported")
    return reported.groupBy("id", "key").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "kind_name", "end"))).alias("spans")
    ).select(F.col("id").alias(id_col), F.col("key").alias("text_key"), "spans")


def described(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind_name"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shipped_rows: int = 100_000) -> DataFrame:
    """``docs`` with every credential in its texts replaced by a placeholder.

    All rows and columns are kept; texts without credentials are unchanged.
    The table of spans, which has rows only for texts that hold some, goes to
    every task if it is small, and is joined by shuffling otherwise.
    """
    found = find_credentials(docs, id_col, text_col).select(
        F.col(id_col).alias("__id"), F.col("text_key").alias("__key"), "spans"
    ).withColumnRenamed("spans", "__spans").checkpoint()
    size = found.agg(F.count("*"), F.sum(F.size("__spans"))).first()
    if (size[1] or 0) <= shipped_rows:
        found = F.broadcast(found)
    joined = docs.join(found, docs[id_col].eqNullSafe(F.col("__id")) & (text_key(text_col) == F.col("__key")), "left")
    text = F.col(text_col)
    spans = F.col("__spans")

    def kept(span: Column, i: Column) -> Column:
        """What stands between the furthest end before a span and the span."""
        reached = F.array_max(F.transform(F.slice(spans, 1, i), lambda s: s["end"]))
        start = F.when(i == 0, 0).otherwise(reached)
        gap = span["start"] - start
        return F.when(gap < 0, "").otherwise(F.concat(F.substring(text, start + 1, gap), F.lit(PLACEHOLDER)))

    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    clean = F.concat(F.array_join(F.transform(spans, kept), ""), F.substring(text, last + 1, F.length(text)))
    return joined.withColumn("__clean", F.when(spans.isNull(), text).otherwise(clean)).select(
        *[F.col("__clean").alias(c) if c == text_col else docs[c] for c in docs.columns]
    )
