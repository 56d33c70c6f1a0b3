"""Find credentials in texts, and tell live ones from examples by who holds them.

Patterns give the certain spans of each text, and further tokens that might be credentials. A hash of
every value is then counted over the whole corpus by distinct documents and owners. A value that several
owners hold is an example copied around; one that a single owner holds looks live. Further tokens
become spans if they look live and are random, or are known as a credential from another place.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgrid.llm.common import stored, table

#: Kinds of spans, in the order in which spans of one place are listed.
KINDS = ("assign", "access", "hex", "token")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
ASSIGN_LENGTH = 12
#: A random token has at least this many characters and bits per character.
RANDOM_LENGTH, RANDOM_BITS = 20, 3.5

_FOUND = "array<struct<start:int,kind:int,end:int,value:binary,random:boolean>>"


def is_random(token: str) -> bool:
    counts = Counter(token).values()
    return len(token) >= RANDOM_LENGTH and -sum(n / len(token) * math.log2(n / len(token)) for n in counts) >= RANDOM_BITS


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of the certain spans, and of tokens with letters and digits outside them."""
    out = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    out += [(m.start(), kind, m.end(), m[0]) for kind, p in ((1, ACCESS), (2, HEX)) for m in p.finditer(text)]
    taken = sorted((a, b) for a, _, b, _ in out)
    for m in TOKEN.finditer(text):
        token = m[0].rstrip(".")
        end = m.start() + len(token)
        if len(token) < 12 or not (re.search("[0-9]", token) and re.search("[A-Za-z]", token)):
            continue
        if not any(a < end and m.start() < b for a, b in taken):
            out.append((m.start(), 3, end, token))
    return sorted(out)


def _scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    digest = lambda v: hashlib.blake2b(v.rstrip(".").encode(), digest_size=16).digest()
    for b in batches:
        found = [[
            {"start": a, "kind": k, "end": e, "value": digest(v), "random": is_random(v)} for a, k, e, v in candidates(t or "")
        ] for t in b["text"]]
        yield pd.DataFrame({"doc_id": b["doc_id"], "owner": b["owner"], "found": found})


def find_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """One row per row of docs (doc_id, text and an owner column): doc_id, spans.

    `spans` is sorted by place; each has kind, start and end in code points (end exclusive), the number of
    documents and owners that hold the value, and `live`, true if only one owner does. Null and empty texts
    have no spans, and documents without an owner share one. Repeated rows are scanned each, but a doc_id
    counts once. Further columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(owner).cast("string").alias("owner"), "text")
    scanned = texts.mapInPandas(_scanned, f"doc_id long, owner string, found {_FOUND}")
    # Stored rows keep their number, so repeated documents stay apart.
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()))
    uses = scanned.select("row", "doc_id", "owner", F.explode("found").alias("f")).select("row", "doc_id", "owner", "f.*")
    known = F.max(F.col("kind") < 3).alias("known")
    # By document, then owner, then value: a value found everywhere is never gathered in one place.
    by_owner = uses.groupBy("value", "owner", "doc_id").agg(known).groupBy("value", "owner").agg(F.count("*").alias("documents"), F.max("known").alias("known"))
    by_value = by_owner.groupBy("value").agg(F.sum("documents").alias("documents"), F.count("*").alias("owners"), F.max("known").alias("known"))
    live = F.col("owners") == 1
    judged = uses.join(by_value, "value").where((F.col("kind") < 3) | (live & (F.col("known") | F.col("random"))))
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    span = F.struct("start", F.col("kind").alias("order"), name.alias("kind"), "end", "documents", "owners", live.alias("live"))
    spans = judged.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    plain = F.transform("spans", lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "documents", "owners", "live"))))
    empty = "array<struct<kind:string,start:int,end:int,documents:bigint,owners:bigint,live:boolean>>"
    return scanned.join(spans, "row", "left").select("doc_id", F.coalesce(plain.cast(empty), F.array().cast(empty)).alias("spans"))


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts and digests of the pattern spans of find_secrets, and all spans as text."""
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    certain = F.filter("spans", lambda s: s["kind"] != KINDS[3])
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(text(certain), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the documents table, owned by their source."""
    return secret_digests(find_secrets(table(spark, folder, "documents")))
