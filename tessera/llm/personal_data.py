"""Personal data in texts, and the words around it that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  Words that
share their texts with one such value, and hardly occur without it, reveal it even after it is
masked: their pointwise mutual information with the value comes close to the value's whole
information content.  Those words are masked too, wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import text_slices, word_hashes
from tessera.session import materialize
from tessera.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# A word proves nothing until it stands with a value in so many different texts, copies aside.
MIN_TEXTS = 3
DISCLOSURE = 0.8
FILTER_BITS = 1 << 23

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# A digit run is tried from its first digit only: no match can start inside one.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]+")
_MARKS = str.maketrans(dict.fromkeys("«»‹›“”„‘’‚–—…¿¡、。，", " "))
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local@domain, found from their @ so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _is_card(text: str) -> bool:
    digits = _digits(text)[::-1]
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(_DOUBLED[d] for d in digits[1::2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, index in KINDS and end of all personal data in a text, in code points and in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if any(c in text for c in "0123456789"):
        ips = (m for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")))
        found += [(m.start(), 1, m.end()) for m in ips]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() > 13 and _is_card(m[0])]
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _free_words(text: str, spans: list[tuple[int, int, int]]) -> list[str]:
    """The words of a text that are in none of its spans, in lower case."""
    words, at = [], 0
    for start, _, end in [*spans, (len(text), 0, len(text))]:
        if start > at:
            words += _WORD.findall(text[at:start].lower())
        at = max(at, end)
    return words


_SPANS = "array<struct<start: bigint, kind: string, end: bigint>>"


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and the spans of personal data of every whole text.

    A text with such data also has its entities (hashes of the different values), its terms (hashes
    of the different words outside the spans) and a signature that its near copies mostly share.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
    codes = pa.list_(pa.int64())

    def entity(text: str, what: int) -> int:
        value = text.lower() if what < 2 else "".join(map(str, _digits(text)))
        return int.from_bytes(xxhash.xxh64_digest(f"{KINDS[what]}:{value}".encode()), "little", signed=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            spans = [base_spans(t) for t in texts]
            rows = [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in s] for s in spans]
            entities, terms, signatures = [], [], []
            for text, own in zip(texts, spans, strict=True):
                entities.append(sorted({entity(text[a:b], k) for a, k, b in own}))
                words = word_hashes([" ".join(_free_words(text, own)).encode()])[0] if own else np.zeros(0, np.uint64)
                terms.append(np.unique(words.view(np.int64)))
                runs = words[:-2] + words[1:-1] * np.uint64(3) + words[2:] * np.uint64(5)
                signatures.append(int(runs.view(np.int64).min()) if len(runs) else len(words))
            same = part.select(["doc_id", "text_hash"]).columns
            yield pa.record_batch(
                [*same, pa.array(rows, span_type), pa.array(entities, codes), pa.array(terms, codes), pa.array(signatures, pa.int64())],
                names=["doc_id", "text_hash", "spans", "entities", "terms", "signature"],
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(
        run, f"doc_id {kind}, text_hash bigint, spans {_SPANS}, entities array<bigint>, terms array<bigint>, signature bigint"
    )


def _term_filter(terms: DataFrame) -> Broadcast:
    """A bit map of fixed size that lets through all words of `terms` and few others."""
    slot = F.pmod("term", F.lit(FILTER_BITS)) + 1  # Spark numbers the bits of its maps from 1
    maps = (
        terms.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in maps:
        at = (r["bucket"] - 1) * len(r["bits"])
        wanted[at : at + len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)
    return terms.sparkSession.sparkContext.broadcast(wanted)


def _wanted_words(texts: list[str], bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word that the filter lets through."""
    codes, counts = word_hashes([t.lower().translate(_MARKS).encode() for t in texts], letters_only=True)
    slots = codes.view(np.int64) % FILTER_BITS
    own = np.flatnonzero((bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1)
    return np.repeat(np.arange(len(counts)), counts)[own], codes[own]


def _documents_with(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """term and n, the number of documents that hold it, for every term of `terms`."""
    shared = _term_filter(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text, codes = _wanted_words([t or "" for t in part.column("text").to_pylist()], shared.value)
            pairs = np.unique(np.stack([text.astype(np.uint64), codes]), axis=1) if len(codes) else np.zeros((2, 0), np.uint64)
            terms, n = np.unique(pairs[1], return_counts=True)
            yield pa.record_batch([pa.array(terms.view(np.int64)), pa.array(n, pa.int64())], names=["term", "n"])

    found = docs.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    return terms.join(found, "term")


def _places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """doc_id, text_hash, start and end of every word of `terms` in every text."""
    shared = _term_filter(terms)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            rows = []
            for i in np.unique(_wanted_words(texts, shared.value)[0]).tolist():
                words = [(m[0].lower(), m.start(), m.end()) for m in _WORD.finditer(texts[i])]
                codes = word_hashes([w.encode() for w, _, _ in words])[0].view(np.int64)
                slots = codes % FILTER_BITS
                hits = np.flatnonzero((shared.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1).tolist()
                rows += [(i, int(codes[j]), *words[j][1:]) for j in hits]
            which, *columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            same = part.select(["doc_id", "text_hash"]).take(pa.array(which, pa.int64()))
            yield pa.record_batch([*same.columns, *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", "text_hash", "term", "start", "end"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = rows.mapInArrow(run, f"doc_id {kind}, text_hash bigint, term bigint, start bigint, end bigint")
    return found.join(terms, "term", "left_semi")


def revealing_terms(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """Every word (term) that gives a piece of personal data away.

    A word counts if it shares at least MIN_TEXTS different texts with the value, not counting near
    copies, and if its mutual information with the value is at least DISCLOSURE of the value's
    own information.  Equal texts are counted together before words and values are paired.
    """
    n = float(scanned.count())
    marked = scanned.where(F.size("entities") > 0)
    texts = marked.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("entities", "terms", "signature")])
    texts = materialize(texts, "texts_with_data")
    different = F.count_distinct("signature")
    by_entity = texts.select("copies", "signature", F.explode("entities").alias("entity")).groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), different.alias("different")
    )
    known = materialize(by_entity.where(F.col("different") >= MIN_TEXTS).drop("different"), "entities")
    # Most values stand in one text or its copies: only texts with others are paired.
    kept = texts.select("copies", "signature", "terms", F.explode("entities").alias("entity")).join(known, "entity")
    both = kept.select("entity", "n_entity", "copies", "signature", F.explode("terms").alias("term")).groupBy("entity", "n_entity", "term").agg(
        F.sum("copies").alias("n_both"), F.count(F.lit(1)).alias("texts"), different.alias("different")
    )
    often = materialize(both.where((F.col("different") >= MIN_TEXTS) & (2 * F.col("different") >= F.col("texts"))), "terms")
    with_term = _documents_with(docs, often.select("term").distinct()).withColumnRenamed("n", "n_term")
    shared = F.log(F.col("n_both") * F.lit(n) / (F.col("n_term") * F.col("n_entity")))
    found = often.join(with_term, "term").where(shared >= DISCLOSURE * F.log(F.lit(n) / F.col("n_entity")))
    return found.select("term").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans to mask in every whole text.

    Returns doc_id, text_hash, spans (personal data) and term_spans (words that reveal it, in whatever
    text they stand), each an array of start, kind and end in code points.  A null text is empty and
    has none; a repeated row has its own row; an empty table gives no rows.  Other columns are ignored.
    """
    scanned = materialize(scan(docs), "personal-data")
    places = _places(docs, materialize(revealing_terms(docs, scanned), "revealing_terms"))
    added = places.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.array_sort(F.collect_set(F.struct("start", F.lit(TERM).alias("kind"), "end"))).alias("term_spans")
    )
    same = scanned["doc_id"].eqNullSafe(added["_id"]) & (scanned["text_hash"] == added["_hash"])
    apart = F.filter("term_spans", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return scanned.join(added, same, "left").select(
        "doc_id", "text_hash", "spans", F.coalesce(apart, F.array().cast(_SPANS)).alias("term_spans")
    )


def _mask(text: str, spans: pa.StructArray) -> str:
    """Replace each span by its kind in brackets; of overlapping spans the first one counts."""
    starts, ends = (spans.field(name).to_numpy() for name in ("start", "end"))
    kinds = spans.field("kind").dictionary_encode()
    names = [f"[{k.upper()}]" for k in kinds.dictionary.to_pylist()]
    order = np.lexsort((-ends, starts))
    out, at = [], 0
    for start, end, kind in zip(*(x[order].tolist() for x in (starts, ends, kinds.indices.to_numpy())), strict=True):
        if start >= at:
            out += [text[at:start], names[kind]]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data, and words that reveal it, generalised to their kind.

    All rows and columns stay, null texts and repeated rows too; n_chars, if there, is counted anew where a
    text changed.
    """
    found = find_personal_data(docs).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.concat("spans", "term_spans").alias("_spans")
    )
    found = found.where(F.size("_spans") > 0).dropDuplicates(["_id", "_hash"])
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts, spans = part.column("text").to_pylist(), part.column("_spans")
            for i in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)).tolist():
                texts[i] = _mask(texts[i], spans[i].values)
            at = part.schema.get_field_index("text")
            yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type)).drop_columns(["_spans"])

    joined = docs.join(found, same, "left").select(*docs.columns, F.col("_spans").isNotNull().alias("_masked"), "_spans")
    masked = joined.mapInArrow(run, joined.drop("_spans").schema)
    if "n_chars" in docs.columns:
        count = F.when(F.col("_masked"), F.length("text")).otherwise(F.col("n_chars"))
        masked = masked.withColumn("n_chars", count.cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def report_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in the documents table."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in KINDS]
    # Terms follow the base kinds, and both arrays are in order; equal starts keep the order of kinds.
    order = F.array(*map(F.lit, (*KINDS, TERM)))
    ranked = F.transform(
        F.concat("spans", "term_spans"),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("spans")), 256).alias("base_sha256"), listed(F.array_sort(ranked)).alias("spans")
    )
