"""Find personal data, and the words that give it away, with SQL functions alone.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and check.  A word that shares documents with such an entity can reveal
it even when the entity itself is hidden: if most documents that have the word
have the same entity, and few others do, reading the word is as good as reading
the entity.  How much words tell of entities is estimated from the documents that
they share over the whole corpus; words beyond the limit are marked as well,
wherever they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.session import scratch_path

#: Patterns of the four kinds.  Each finds what its plain form would, the plain form being the
#: same without ``\G``, lookbehinds and possessive marks, which only keep long runs from being
#: searched again from each of their characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, pattern: Column, order: int, kind: str) -> Column:
    """Array of ``start, order, end, kind, value`` of all matches, in characters from 0, end exclusive.

    Splitting at the pattern gives the text between the matches, so their
    lengths add up to the places.
    """
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    none = F.expr("cast(array() as array<struct<start:int,order:int,end:int,kind:string,value:string>>)")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("value")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(none)


def entity_spans(text: Column) -> Column:
    """All entities of a text by start, then kind; a null text has none."""
    text = F.coalesce(text, F.lit(""))

    def checked(order: int, kind: str) -> Column:
        return F.filter(_matches(text, F.lit(PATTERNS[kind]), order, kind), lambda s: _valid(kind, s["value"]))

    return F.array_sort(F.concat(*(checked(i, kind) for i, kind in enumerate(KINDS))))


def count_of(kind: str, spans: Column) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _words(text: Column) -> Column:
    """Distinct words in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")), "")


@dataclass
class Disclosure:
    """When a word reveals an entity.

    Who reads the word lacks at most ``hidden_bits`` of the information which
    entity the document has: the negative logarithm of the entity's share among
    the documents with the word.  The word has to tell ``told_bits`` of it, the
    logarithm of how much larger that share is than among all documents, so what
    many documents have, such as a contact address below each, is not revealed
    by the words around it.  Over all different texts with both, the word has to
    tell ``proof_bits``: fewer are met by chance.
    """

    hidden_bits: float = 1.0
    told_bits: float = 6.0
    proof_bits: float = 16.0


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write to the shared scratch folder and read back: executors may go, and Spark knows the size when it plans a join."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Most bytes that are sent to every executor for a join; beyond them both sides are shuffled.
SENT_BYTES = 32_000_000


def sent_if_small(table: DataFrame, size: Column) -> DataFrame:
    """A stored table whose rows take ``size`` bytes and little else, sent whole to the other side of a join if it is small."""
    total = table.agg(F.sum(size + 32)).first()[0] or 0
    return F.broadcast(table) if total <= SENT_BYTES else table


def _revealing_words(found: DataFrame, documents_of: DataFrame, total: int, limits: Disclosure) -> DataFrame:
    """Words that reveal an entity.  ``found`` are the documents with entities, ``documents_of`` counts those of each word.

    Copies of a text count as documents, not as further texts.  Entities of the
    same texts share the same words, so they are counted as one group.  Words of
    far more documents than an entity has cannot reveal it and never meet it.
    """
    names = F.array_distinct(F.transform("entities", lambda s: F.concat_ws(":", s["kind"], s["value"])))
    texts = found.groupBy("copy").agg(F.count(F.lit(1)).alias("copies"), F.any_value(names).alias("names"), F.any_value("words").alias("words"))
    texts = _stored(texts, "texts")
    entities = texts.select("copy", "copies", F.explode("names").alias("entity"))
    group = F.struct(F.sum("copies").alias("documents"), F.bit_xor(F.xxhash64("copy")).alias("members"))
    rare = F.log2(total / F.col("group.documents")) >= limits.told_bits
    groups = entities.groupBy("entity").agg(group.alias("group"), F.count(F.lit(1)).alias("texts")).where((F.col("texts") > 1) & rare)
    groups = entities.join(groups, "entity").select("copy", "group").distinct()

    words = texts.join(groups.select("copy").distinct(), "copy", "left_semi").select("copy", "copies", F.explode("words").alias("word"))
    pairs = words.join(documents_of, "word").join(groups, "copy")
    pairs = pairs.where(F.col("documents") <= F.col("group.documents") * 2**limits.hidden_bits)
    shared = pairs.groupBy("word", "documents", "group").agg(F.sum("copies").alias("together"), F.count(F.lit(1)).alias("texts"))
    share = F.col("together") / F.col("documents")
    told = F.log2(share * total / F.col("group.documents"))
    enough = (-F.log2(share) <= limits.hidden_bits) & (told >= limits.told_bits) & (told * F.col("texts") >= limits.proof_bits)
    return shared.where((F.col("texts") > 1) & enough).select("word").distinct()


def personal_data_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", disclosure: Disclosure = Disclosure()) -> DataFrame:
    """``id, entities, spans``: per document, the entities found and these with the words that reveal them.

    Both are arrays of ``start, order, end, kind, value`` sorted by start and
    kind, in characters from 0 with the end exclusive; revealing words are of
    kind ``term``.  A null text has none.  Each row comes back once, whatever
    its id; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("copy", F.xxhash64("text"))

    found = texts.withColumn("entities", entity_spans(F.col("text")))
    words = F.when(F.size("entities") > 0, _words(F.col("text")))
    found = _stored(found.select("id", "copy", "entities", words.alias("words")), "entities")

    having = texts.select("copy", F.explode(_words(F.col("text"))).alias("word"))
    documents_of = having.groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    revealing = _revealing_words(found.where(F.size("entities") > 0), documents_of, max(1, found.count()), disclosure)
    marked = having.join(sent_if_small(_stored(revealing, "revealing"), F.octet_length("word")), "word").groupBy("copy")
    marked = _stored(marked.agg(F.concat_ws("|", F.sort_array(F.collect_set("word"))).alias("words")), "terms")

    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("words"), F.lit(r")(?!\p{L})"))
    terms = texts.join(sent_if_small(marked, F.octet_length("words")), "copy").select("copy", _matches(F.col("text"), pattern, len(KINDS), "term").alias("terms")).dropDuplicates(["copy"])
    both = found.select("id", "copy", "entities").join(terms, "copy", "left")

    def apart(term: Column) -> Column:
        return ~F.exists("entities", lambda e: (e["start"] <= term["start"]) & (term["end"] <= e["end"]))

    spans = F.array_sort(F.concat("entities", F.filter("terms", apart)))
    return both.select("id", "entities", F.when(F.col("terms").isNull(), F.col("entities")).otherwise(spans).alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def generalised(text: Column, spans: Column) -> Column:
    """``text`` with the name of its kind in place of each entity, and without revealing words; overlapping spans go together."""

    def add(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(F.lit(0), s["start"] - done["at"]))
        label = F.when((s["start"] < done["at"]) | (s["kind"] == "term"), "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], kept, label).alias("out"))

    rest = F.lit(2**31 - 1)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    changed = F.aggregate(spans, start, add, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, rest)))
    return F.when(F.size(spans) > 0, changed).otherwise(text)
