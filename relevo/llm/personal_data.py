"""Personal data in texts: fixed formats, and identifiers learned from context.

E-mail addresses, IP addresses, payment cards and phone numbers have formats of
their own.  Other identifiers are found by bootstrapping: the entities found so far
are the seeds; the words before them are lexical patterns; a pattern is trusted as
far as the tokens it precedes are known entities, and a token as far as trusted
patterns precede it.  Patterns and tokens score each other for a few turns over the
whole corpus, and what stands behind a trusted pattern is an identifier too.

Offsets count code points; ends are exclusive.

Defined cases: a null or empty text has no spans; repeated rows get the same spans;
without seeds nothing is learned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm import tables
from relevo.operators.sizing import bounded_broadcast

KINDS = ("email", "ip", "card", "phone", "identifier")
TURNS = 3
MIN_TRUST = 0.6  # confidence from which a pattern finds new identifiers
MIN_SEEDS = 3  # different trusted tokens that a pattern must precede

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# All characters of an IP address, card or phone number: none of them crosses the end of such a run.
_NUMERIC = re.compile(r"[0-9+][0-9\x20().+-]*")
_NO_DIGIT = re.compile("[^0-9]+")

# A token that may be an identifier: at least six letters, digits and joints, with a digit among them.
_TOKEN = re.compile(r"[A-Za-z0-9@._+-]*[A-Za-z0-9]")
_JOINED = "@._+-" + _LOCAL
MIN_TOKEN = 6
_BEFORE = re.compile(r"(\S+)[\s\"'(=:]+\Z")
CONTEXT = 60  # characters looked at first before a token; more where what is looked for is longer

SPAN = "struct<start:int,end:int,kind:int,token:string,pattern:string>"


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    floor, at = 0, text.find("@")
    while at >= 0:
        before = text[floor:at]
        start = floor + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        floor = at + 1
        if found:
            yield start, found.end()
            floor = found.end()
        at = text.find("@", floor)


def _numbers(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _NUMERIC.finditer(text))


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all entities with a format of their own, by start and kind."""
    found = [(a, b, 0) for a, b in _emails(text)]
    for run in _numbers(text):
        if run[1] - run[0] < 7:
            continue
        found += [(*m.span(), 1) for m in _IP.finditer(text, *run)
                  if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
        for pattern, kind, least, most in ((_CARD, 2, 12, 19), (_PHONE, 3, 9, 15)):
            for m in pattern.finditer(text, *run):
                digits = _NO_DIGIT.sub("", m[0])
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    found.append((*m.span(), kind))
    return sorted(found, key=lambda x: (x[0], x[2]))


def _joined_from(text: str, low: int, at: int) -> int:
    """Where the run of joined characters that goes up to ``at`` starts, at ``low`` at the earliest."""
    width = CONTEXT
    while True:
        first = max(low, at - width)
        start = first + len(text[first:at].rstrip(_JOINED))
        if start > first or first == low:
            return start
        width *= 4


def tokens(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of all tokens that may be identifiers."""
    end = 0
    for at, _ in _numbers(text):
        if at >= end:
            start = _joined_from(text, end, at)
            found = _TOKEN.match(text, start)
            if found:
                end = max(found.end(), at + 1)
                if found.end() - start >= MIN_TOKEN and any("0" <= c <= "9" for c in found[0]):
                    yield start, found.end()


def _pattern(text: str, start: int) -> str | None:
    """The word before a position with its joint: ``token =`` for ``token = "``."""
    width = CONTEXT
    while True:
        first = max(0, start - width)
        before = text[first:start]
        m = _BEFORE.search(before)
        if first == 0 or m and m.start() or not _BEFORE.search("x" + before[-1:]):
            return None if m is None else before[m.start():].strip().lower()
        width *= 4


def find_spans(documents: DataFrame) -> DataFrame:
    """doc_id, row key and spans of every document: the entities, then the tokens that may be identifiers (kind 4)."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                entities = fixed_formats(text) if text else []
                spans = [dict(start=a, end=b, kind=k, token=text[a:b], pattern=_pattern(text, a)) for a, b, k in entities]
                taken = [(a, b) for a, b, _ in entities]
                for start, end in tokens(text) if text else ():
                    if not any(a < end and start < b for a, b in taken) and (pattern := _pattern(text, start)):
                        spans.append(dict(start=start, end=end, kind=4, token=text[start:end], pattern=pattern))
                rows.append(spans)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "row": batch.column("row"), "spans": pa.array(rows, pa.list_(pa.struct(
                [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("token", pa.string()),
                 ("pattern", pa.string())])))})

    return documents.select(F.col("doc_id").cast("long"), tables.row_key().alias("row"), "text").mapInArrow(
        found, f"doc_id long, row long, spans array<{SPAN}>")


def trusted_patterns(spans: DataFrame) -> DataFrame:
    """Patterns that reliably precede identifiers, with their trust.

    ``spans`` has token, pattern and kind.  Edges of the graph are counted once for
    the corpus; each turn scores patterns by their tokens, then tokens by their patterns.
    """
    edges = tables.written(
        spans.where("pattern is not null").groupBy("pattern", "token").agg((F.min("kind") < 4).alias("seed")), "patterns")
    tokens = edges.groupBy("token").agg(F.max(F.col("seed").cast("double")).alias("trust"))
    patterns = None
    for _ in range(TURNS):
        patterns = (edges.join(tokens, "token").groupBy("pattern")
                    .agg(F.sum("trust").alias("known"), F.count("*").alias("all"))
                    .select("pattern", "known", (F.col("known") / (F.col("all") + 1)).alias("trust")))
        tokens = edges.join(patterns.select("pattern", F.col("trust").alias("by")), "pattern").groupBy("token").agg(
            F.greatest(F.max(F.col("seed").cast("double")), F.max("by")).alias("trust"))
        tokens = tables.written(tokens, "tokens")
    return patterns.where((F.col("trust") >= MIN_TRUST) & (F.col("known") >= MIN_SEEDS)).select("pattern", "trust")


def extract(documents: DataFrame) -> DataFrame:
    """doc_id, row key and spans (start, end, kind name) of every document: entities and learned identifiers."""
    found = tables.written(find_spans(documents), "spans")
    # equal ids may stand for different texts, and ids may be missing, so each row has a key of its own
    maybe = found.where(F.exists("spans", lambda s: s.kind == 4)).select(
        "row", F.inline(F.filter("spans", lambda s: s.kind == 4)))
    learned = (maybe.join(trusted_patterns(found.select(F.inline("spans"))), "pattern")
               .groupBy("row").agg(F.collect_set(F.struct("start", "end", "token")).alias("learned")))
    names = F.array(*[F.lit(k) for k in KINDS])

    def keep(s: Column) -> Column:
        same = F.struct(s.start.alias("start"), s.end.alias("end"), s.token.alias("token"))
        return (s.kind < 4) | F.coalesce(F.array_contains("learned", same), F.lit(False))

    return found.join(learned, "row", "left").select("doc_id", "row", F.transform(F.filter("spans", keep), lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), names[s.kind].alias("kind"), s.kind.alias("rank"))).alias("spans"))


def redact(documents: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in angle brackets."""
    row, found = tables.free_names(documents, "row", "spans")
    spans = extract(documents).where(F.size("spans") > 0).groupBy(F.col("row").alias(row)).agg(
        F.array_distinct(F.flatten(F.collect_set("spans"))).alias(found))

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for k, spans in enumerate(batch.column(found).to_pylist()):
                if spans and texts[k]:
                    parts, at, text = [], 0, texts[k]
                    for s in sorted(spans, key=lambda s: (s["start"], s["rank"])):
                        if s["start"] >= at:
                            parts += [text[at:s["start"]], f"<{s['kind']}>"]
                        at = max(at, s["end"])
                    texts[k] = "".join([*parts, text[at:]])
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != found}
            yield pa.record_batch(columns | {"text": pa.array(texts, pa.string())})

    spans = bounded_broadcast(tables.written(spans, "redacted"))
    return documents.withColumn(row, tables.row_key()).join(spans, row, "left").select(*documents.columns, found).mapInArrow(replaced, documents.schema)


def _listed(spans: Column) -> Column:
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.rank.alias("rank"),
                                                                s.end.alias("end"), s.kind.alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = extract(tables.read(spark, data_dir, "documents"))
    fixed = F.filter("spans", lambda s: s.rank < 4)
    ranks = F.transform("spans", lambda s: s.rank)

    def count(rank: int) -> Column:
        return F.size(F.filter(ranks, lambda r: r == rank)).cast("long")

    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])],
        F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
