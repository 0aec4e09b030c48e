"""Secret scans over versioned texts with a ledger of what has been scanned.

A text is known by its SHA-256.  The ledger lists, for every such blob, which versions of
which rules have read it and what they found, so a run scans only blobs and rule versions
that it has not seen, each blob once however many paths and versions hold it.  Findings
are then joined back to every row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearage.operators import splittable_join
from arrearage.sources.storage import exists


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when its ``group`` has ``least`` characters or more.

    Raise ``version`` whenever anything else changes: old findings then no longer count.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key in PEM or PGP armour: its first line, headers, and base64 text up to the last
# line.  Line breaks may be escaped, quoted or turned into spaces.  Without a last line the
# key goes on while lines of base64 alone, or long runs of it, follow each other.
_KEY_LINE = r"[A-Z0-9\x20]*PRIVATE\x20KEY(?:\x20BLOCK)?-----"
_KEY_HEADERS = (r"""(?:[\s\\rn"'>#*|+,;]*(?:Proc-Type|DEK-Info|Version|Comment|Charset|Hash|MessageID):"""
                r"""(?:(?!-----)[^\r\n\\])*+)*+""")
_KEY_LINES = (r"""(?:[\s\\"'>#*|,;+]*[A-Za-z0-9+/=]{24,}"""
              r"""|(?:\s*\n[\s>#*|"']*|\\n)[A-Za-z0-9+/=]+(?=["'\\]|\s*[\r\n]|\s*\Z))*+""")
PRIVATE_KEY = (rf"""-----BEGIN\x20{_KEY_LINE}{_KEY_HEADERS}"""
               rf"""(?:[A-Za-z0-9+/=\s\\"'>#*|,;]*+-----END\x20{_KEY_LINE}|{_KEY_LINES})""")

# In order of precedence among findings that start at the same character.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", PRIVATE_KEY, version=2),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

# An array is copied whenever it grows, so findings gather in blocks of this many.
BLOCK = 256

_FINDING = "struct<start:int,rank:int,kind:string,end:int>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_blocks(items: Column) -> Column:
    """A filled array as an array of arrays of at most ``BLOCK`` items."""
    return F.transform(F.sequence(F.lit(1), F.size(items), F.lit(BLOCK)), lambda first: F.slice(items, first, BLOCK))


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """Findings of one rule: leftmost matches that don't overlap, in code points.

    Splitting at the matches gives the texts between them, so adding up lengths places
    every match without searching again.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, 0).alias("whole"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    lengths = F.transform(parts, lambda part: F.struct(
        F.length(part["gap"]).alias("gap"), F.coalesce(F.length(part["whole"]), F.lit(0)).alias("whole"),
        (F.length(part["value"]) >= rule.least).alias("counts")))

    def place(block: Column, begin: Column) -> Column:
        """Findings of one block of parts that begins at character ``begin``."""
        start = F.struct(begin.alias("at"), F.array().cast(f"array<{_FINDING}>").alias("found"))

        def add(so_far: Column, part: Column) -> Column:
            first = so_far["at"] + part["gap"]
            end = first + part["whole"]
            finding = F.struct(first.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
            found = F.when(part["counts"], F.concat(so_far["found"], F.array(finding)))
            return F.struct(end.alias("at"), F.coalesce(found, so_far["found"]).alias("found"))

        return F.aggregate(block, start, add, lambda end: end["found"])

    def placed(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda size, part: size + part["gap"] + part["whole"]))
        begins = F.aggregate(sizes, F.array(F.lit(0)), lambda so_far, size: F.concat(so_far, F.array(F.element_at(so_far, -1) + size)))
        return F.flatten(F.zip_with(blocks, F.slice(begins, 1, F.size(blocks)), place))

    return F.when(text.rlike(rule.pattern), _once(lengths, lambda parts: _once(_in_blocks(parts), placed))).otherwise(
        F.array().cast(f"array<{_FINDING}>"))


def _under_rule(findings: Column, rule: Rule) -> Column:
    return F.transform(findings, lambda x: F.struct(F.lit(rule.key).alias("rule"), x.alias("finding")))


def scan_secrets(versions: DataFrame, ledger: str, text_column: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(record, blob, findings)`` for every row of ``versions``.

    ``record`` holds the row's own columns, ``blob`` the SHA-256 of its text, and
    ``findings`` its secrets ``(start, rank, kind, end)`` in order of place.  ``ledger`` is
    the folder of the ledger table, made by the first run.  A null text counts as empty
    and has no findings; repeated rows all get theirs.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = versions.select(F.struct("*").alias("record"), F.unhex(F.sha2(text, 256)).alias("blob"))
    blobs = versions.select(text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob")).dropDuplicates(["blob"])
    wanted = F.array(*[F.lit(rule.key) for rule in rules])
    if exists(spark, ledger):
        seen = spark.read.parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left")
        todo = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.withColumn("rules", todo).where(F.size("rules") > 0)
        due = [F.array_contains("rules", rule.key) for rule in rules]
    else:
        blobs = blobs.withColumn("rules", wanted)
        due = [F.lit(True) for _ in rules]
    found = [F.when(is_due, _under_rule(_matches(F.col("text"), rule, rank), rule))
             for rank, (rule, is_due) in enumerate(zip(rules, due, strict=True))]
    blobs.select("blob", "rules", F.flatten(F.array_compact(F.array(*found))).alias("found")).write.mode(
        "append").parquet(ledger)

    current = F.filter("found", lambda x: F.array_contains(wanted, x["rule"]))
    findings = (spark.read.parquet(ledger).select("blob", current.alias("found")).where(F.size("found") > 0)
                .groupBy("blob").agg(F.flatten(F.collect_list("found.finding")).alias("findings")))
    none = F.array().cast(f"array<{_FINDING}>")
    return splittable_join(rows, findings, ["blob"]).select(
        "record", "blob", F.array_sort(F.coalesce("findings", none)).alias("findings"))


def redacted(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """``text`` with every finding replaced by ``mark``; overlapping ones share one mark.

    ``findings`` are in order of place.  They are cut out a block at a time, each from its own
    stretch of the text, so a text with many findings isn't searched from its start for each.
    """
    def cut(block: Column, begin: Column, stretch: Column) -> Column:
        """The stretch of text that begins at character ``begin``, without the block's findings."""
        def add(so_far: Column, finding: Column) -> Column:
            gap = F.substring(stretch, so_far["at"] - begin + 1, finding["start"] - so_far["at"])
            return F.struct(F.greatest(so_far["at"], finding["end"]).alias("at"), F.when(
                finding["start"] >= so_far["at"], F.concat(so_far["out"], gap, F.lit(mark))).otherwise(so_far["out"]).alias("out"))

        return F.aggregate(block, F.struct(begin.alias("at"), F.lit("").alias("out")), add, lambda end: end["out"])

    def without(blocks: Column) -> Column:
        reach = F.aggregate(blocks, F.array(F.lit(0)), lambda so_far, block: F.concat(so_far, F.array(F.greatest(
            F.element_at(so_far, -1), F.array_max(block["end"])))))
        return _once(reach, lambda reach: F.concat(
            F.array_join(F.zip_with(blocks, F.slice(reach, 1, F.size(blocks)), lambda block, begin: _once(
                F.substring(text, begin + 1, F.array_max(block["end"]) - begin), lambda stretch: cut(block, begin, stretch))), ""),
            F.substring(text, F.element_at(reach, -1) + 1, F.length(text))))

    return F.when(F.size(findings) > 0, _once(_in_blocks(findings), without)).otherwise(text)
