"""Credentials in texts, told apart from copied examples by who else has them.

Each kind of credential is a regular expression that runs in the JVM. The value
of every candidate is hashed, and the hashes are counted over the whole corpus
by distinct owner and repository. A value that several owners hold is a sample
from some manual; one that a single owner holds may be live.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.tables import read_table, stored

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
OPAQUE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])[A-Za-z0-9_-]{20,}"

RUN_MATCHES = 256

KINDS = ("assign", "access", "hex", "opaque")
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Spans of the leftmost non-overlapping matches, in code points, from the pieces between them.

    Appending to an array copies it, so the matches are gathered in runs of bounded length,
    whose spans are then moved to where the run starts.
    """
    value = (lambda m: F.regexp_extract(m, pattern, 2)) if kind == 0 else (lambda m: m)
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )

    def after(done: Column, piece: Column) -> Column:
        return done["at"] + F.length(piece["before"]) + F.coalesce(F.length(piece["match"]), F.lit(0))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["before"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), after(done, piece).alias("end"), value(piece["match"]).alias("value"))
        return F.struct(
            after(done, piece).alias("at"),
            F.when(piece["match"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span.cast(SPAN)))).alias("spans"),
        )

    def run_spans(run: Column) -> Column:
        """Spans of one run, measured from the run's own start, and the run's length."""
        return F.aggregate(run, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")), step)

    def moved(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda s: s.withField("start", s["start"] + by).withField("end", s["end"] + by))

    def joined(runs: Column) -> Column:
        starts = F.aggregate(runs, F.array(F.lit(0)), lambda at, run: F.concat(at, F.array(F.element_at(at, -1) + run["at"])))
        return _bound(starts, lambda at: F.flatten(F.transform(runs, lambda run, i: moved(run["spans"], F.get(at, i)))))

    def in_runs(found: Column) -> Column:
        begins = F.sequence(F.lit(1), F.size(found), F.lit(RUN_MATCHES))
        return _bound(F.transform(begins, lambda first: run_spans(F.slice(found, first, RUN_MATCHES))), joined)

    found = _bound(pieces, in_runs)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def candidate_spans(text: Column) -> Column:
    """All candidates of a text by start, then kind; ``value`` is the SHA-256 of the credential itself.

    An assigned value counts from six characters on. A candidate of the open kind
    ``opaque`` (20 or more mixed letters and digits) is left out where another kind covers it.
    """
    text = F.coalesce(text, F.lit(""))
    assign = F.filter(_matches(text, ASSIGN, 0), lambda s: F.length(s["value"]) >= 6)
    known = F.concat(assign, _matches(text, ACCESS, 1), _matches(text, HEX, 2))
    opaque = F.filter(
        _matches(text, OPAQUE, 3),
        lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
    )
    return F.transform(
        F.array_sort(F.concat(known, opaque)), lambda s: s.withField("value", F.sha2(s["value"].cast("binary"), 256))
    )


def ownership(candidates: DataFrame, owner: str, repository: str) -> DataFrame:
    """Distinct owners and repositories per credential hash ``value``.

    Each step is a partial aggregate, so a value that a third of all rows hold
    reaches a task as one row per owner and upstream task.
    """
    by_owner = candidates.select("value", owner, repository).distinct().groupBy("value", owner).agg(F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("repositories").alias("n_repositories"))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source", max_owners: int = 1) -> DataFrame:
    """Per document its candidate spans, each with the owners of its value and whether it looks live.

    ``live`` is true where at most ``max_owners`` distinct owners hold the value; the
    documents are the repositories. Columns: the id and ``spans``, an array sorted by
    start and kind. A null text has no spans; all null owners count as one owner. Every row
    has the spans of its own text, also where ids repeat or are missing. Other columns of the input are ignored.
    """
    found = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), F.col(owner).alias("owner"), candidate_spans(F.col(text)).alias("found")), "secrets")
    candidates = found.where(F.size("found") > 0).select("row", "id", "owner", F.inline("found"))
    held = stored(ownership(candidates, "owner", "id"), "secret-owners")
    live = (F.col("n_owners") <= max_owners).alias("live")
    judged = candidates.join(held, "value").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "kind", "end", "value", "n_owners", "n_repositories", live))).alias("spans")
    )
    none = F.array().cast(judged.schema["spans"].dataType)
    joined = found.join(judged, "row", "left")
    return joined.select(F.col("id").alias(doc_id), F.coalesce("spans", none).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind, a digest of the fixed kinds and all spans.

    An opaque candidate is reported only where a single source holds it.
    """
    spans = F.col("spans")
    fixed = F.filter(spans, lambda s: s["kind"] < KINDS.index("opaque"))

    def count(test) -> Column:
        return F.size(F.filter(spans, test)).cast("long")

    def of_kind(name: str) -> Column:
        return count(lambda s: s["kind"] == KINDS.index(name)).alias(f"n_{name}")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        of_kind("assign"), of_kind("access"), of_kind("hex"),
        F.sha2(_listed(fixed).cast("binary"), 256).alias("base_sha256"),
        _listed(F.filter(spans, lambda s: (s["kind"] < KINDS.index("opaque")) | s["live"])).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_copied"),
    )
