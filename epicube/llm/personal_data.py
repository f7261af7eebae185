"""Personal data: patterns of four kinds, and more identifiers found by their contexts.

E-mail addresses, IP addresses, card and phone numbers are matched as such. They are also the
seeds of a bootstrapped extraction: the words around them form lexical patterns; a pattern is
trusted if most different values seen in it are known to be of one kind; trusted patterns mark
unseen identifiers, which count as known in the next round."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicube.llm.texts import append, kept, read_table, slices, with_columns

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What could be an identifier if it has four digits: groups of digits with a space between them,
#: or else a run without white space.
DIGITS = re.compile(rf"(?<!\S)(?:[(+]*+[0-9][0-9()/.-]*+(?:\x20\(?[0-9][0-9()/-]*+(?=[\s.,;:!?\"'\]}}>|]|$))++|[^\s0-9]*+[0-9]\S*+)")
#: A spelled-out @, with or without brackets, and the domain after it.
AT = re.compile(r"\x20?[(\[{<]\x20?at\x20?[)\]}>]\x20?|\x20at\x20", re.IGNORECASE)
DOT = r"(?:\x20?[(\[{<]\x20?dot\x20?[)\]}>]\x20?|\x20dot\x20)"
SPELLED = re.compile(rf"[a-z0-9-]++(?:(?:\.|{DOT})[a-z0-9-]++)+", re.IGNORECASE)
#: A text without any of these has nothing to find.
SIGNS = r"(?i)[0-9@]|[(\[{<] ?at ?[)\]}>]|[(\[{< ]dot[)\]}> ]"
WORD = re.compile(r"\S+")
EDGES = ".,;:!?\"'()[]{}<>|"
#: Characters around a value that are searched for the words of its context.
NEAR = 80
#: Different known values that a pattern needs, and the share of known values among all in it.
SUPPORT, PRECISION = 5, 0.6


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, @ and a domain with a dot, read outwards from each @."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the four kinds by start, then kind. A match that fails its check is dropped."""
    found = [(a, b, "email") for a, b in emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) <= 3 for x in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 14, 19), ("phone", PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns of a place: the two words before it, and the words on both sides."""
    left = [w.strip(EDGES) for w in WORD.findall(text[max(0, start - NEAR) : start].lower())[-2:]]
    right = [w.strip(EDGES) for w in WORD.findall(text[end : end + NEAR].lower())[:1]]
    return ([" ".join(left) + " _"] if len(left) == 2 and all(left) else []) + ([f"{left[-1]} _ {right[0]}"] if left and right and left[-1] and right[0] else [])


def candidates(text: str) -> list[tuple[int, int]]:
    """Places by start that could hold an identifier: addresses with a spelled-out @, and digits."""
    found = []
    for m in AT.finditer(text):
        start = m.start()
        while start > 0 and text[start - 1] in LOCAL:
            start -= 1
        domain = SPELLED.match(text, m.end()) if start < m.start() else None
        # Without brackets, "at" is a plain word unless the dot is spelled out as well.
        if domain and (m[0].strip().lower() != "at" or re.search(DOT, domain[0], re.IGNORECASE)):
            found.append((start, domain.end()))
    for m in DIGITS.finditer(text):
        own = m[0].strip(EDGES)
        start = m.start() + m[0].index(own)
        end = start + len(own)
        if ")" in own and "(" not in own[: own.index(")")] and text[start - 1 : start] == "(":
            start -= 1
        if len(re.findall("[0-9]", own)) >= 4:
            found.append((start, end))
    return sorted(found)


def mentions(text: str, base: list[tuple[int, int, str]]) -> list[dict]:
    """Every base span and every other candidate, with its value and patterns."""
    out = [(a, b, kind) for a, b, kind in base]
    taken = sorted((a, b) for a, b, _ in base)
    k = last = 0
    for start, end in candidates(text):
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if start >= last and all(b <= start or a >= end for a, b in taken[k : k + 4]):
            out.append((start, end, None))
            last = end
    return [{"start": a, "end": b, "kind": kind, "value": text[a:b], "patterns": contexts(text, a, b)} for a, b, kind in out]


MENTION = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))])


def discovered(seen: DataFrame) -> DataFrame:
    """Values of unseen identifiers with their kind, from ``seen`` (kind, value, patterns)."""
    edges = kept(seen.select("value", F.explode("patterns").alias("pattern")).distinct(), "pattern-values")
    known = kept(seen.where("kind is not null").groupBy("value").agg(F.min("kind").alias("kind")), "known-values")
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("all"))
    new = known.limit(0)
    while True:
        rated = edges.join(known, "value").groupBy("pattern", "kind").agg(F.count("*").alias("hits")).where(F.col("hits") >= SUPPORT)
        trusted = rated.join(sizes, "pattern").where(F.col("hits") >= PRECISION * F.col("all"))
        score = F.col("hits") / F.col("all") * F.log2("hits")
        found = edges.join(trusted, "pattern").groupBy("value").agg(F.max_by("kind", F.struct(score, "kind")).alias("kind"))
        found = kept(found.join(known, "value", "left_anti"), "new-values")
        if found.isEmpty():
            return new
        new, known = new.unionByName(found), kept(known.unionByName(found), "known-values")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with n_email, n_ip, n_card, n_phone and base_sha256 (of the
    pattern matches), and spans (those and the discovered ones) as kind:start:end by start,
    then kind, joined by commas; offsets are code points, ends exclusive.

    Null and empty texts have none. Repeated rows are kept. Input columns with the names of
    the added ones are replaced."""
    added = "pii_mentions array<struct<start:int,end:int,kind:string,value:string,patterns:array<string>>>, base_sha256 string"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = pc.if_else(pc.match_substring_regex(pc.fill_null(batch.column(text), ""), SIGNS), batch.column(text), "").to_pylist()
            base = [base_spans(t) if t else [] for t in texts]
            digests = [hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, b, k in spans).encode()).hexdigest() for spans in base]
            rest = batch.select([n for n in batch.schema.names if n != text])
            yield append(rest, {"pii_mentions": pa.array([mentions(t, b) if t else [] for t, b in zip(texts, base)], pa.list_(MENTION)), "base_sha256": pa.array(digests, pa.string())})

    names = [f"n_{kind}" for kind in KINDS]
    own = docs.drop(*(c for c in (*names, "spans", "pii_row") if c != text)).withColumn("pii_row", F.monotonically_increasing_id())
    found = kept(own.mapInArrow(find, with_columns(own.drop(text), added)), "pii-mentions")
    seen = found.select("pii_row", F.explode("pii_mentions").alias("m")).select("pii_row", "m.*")
    more = seen.where("kind is null").drop("kind").join(discovered(seen), "value")
    extra = more.groupBy("pii_row").agg(F.collect_list(F.struct("start", "end", "kind")).alias("pii_more"))
    base = F.filter("pii_mentions", lambda m: m["kind"].isNotNull())
    ordered = lambda spans: F.transform(spans, lambda m: F.struct(
        m["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), m["kind"]).alias("place"), m["end"].alias("end"), m["kind"].alias("kind")))
    every = F.sort_array(F.concat(ordered(base), F.coalesce(ordered(F.col("pii_more")), F.array())))
    said = F.array_join(F.transform(every, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")
    of_kind = lambda kind: F.filter(base, lambda m: m["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(n) for kind, n in zip(KINDS, names)]
    rest = [c for c in found.columns if c not in ("pii_row", "pii_mentions", "base_sha256")]
    return found.join(extra, "pii_row", "left").select(*rest, *counts, "base_sha256", said.alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
