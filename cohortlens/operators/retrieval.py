"""Document retrieval: chunking, a sparse TF-IDF index and dense vector search.

Chunking is the one step that walks a text sequentially (each cut depends on
the previous one), so it runs as a Python generator over Arrow batches of
documents; a document never leaves its task.  Everything after it is
relational: tokens are exploded into (chunk, term) rows, the vocabulary is a
top-k aggregate with a fixed size cap, the index is a join against that capped
vocabulary, and a search is a join of query terms to postings followed by a
per-query top-k.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Break points tried in order when a window must be cut inside the text.
SEPARATORS = ("\n\n", "\n", ". ", " ")

# English stop words removed before terms are formed: the standard list of 318 words
# used by common text-vectorising libraries, in alphabetical order.
ENGLISH_STOP_WORDS = frozenset("""
a about above across after afterwards again against all almost alone along already also although always am among
amongst amoungst amount an and another any anyhow anyone anything anyway anywhere are around as at back be became
because become becomes becoming been before beforehand behind being below beside besides between beyond bill both
bottom but by call can cannot cant co con could couldnt cry de describe detail do done down due during each eg eight
either eleven else elsewhere empty enough etc even ever every everyone everything everywhere except few fifteen fifty
fill find fire first five for former formerly forty found four from front full further get give go had has hasnt have
he hence her here hereafter hereby herein hereupon hers herself him himself his how however hundred i ie if in inc
indeed interest into is it its itself keep last latter latterly least less ltd made many may me meanwhile might mill
mine more moreover most mostly move much must my myself name namely neither never nevertheless next nine no nobody
none noone nor not nothing now nowhere of off often on once one only onto or other others otherwise our ours
ourselves out over own part per perhaps please put rather re same see seem seemed seeming seems serious several she
should show side since sincere six sixty so some somehow someone something sometime sometimes somewhere still such
system take ten than that the their them themselves then thence there thereafter thereby therefore therein thereupon
these they thick thin third this those though three through throughout thru thus to together too top toward towards
twelve twenty two un under until up upon us very via was we well were what whatever when whence whenever where
whereafter whereas whereby wherein whereupon wherever whether which while whither who whoever whole whom whose why
will with within without would yet you your yours yourself yourselves
""".split())

# A token is a maximal run of two or more letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


# --- chunking ------------------------------------------------------------------------------

class BreakPoints:
    """Where a text may be cut: the offset after every separator, by separator."""

    def __init__(self, text: str):
        # The lookahead also finds separators that overlap, as in three line breaks in a row.
        self.offsets = [([m.start() + len(s) for m in re.finditer(f"(?={re.escape(s)})", text)], len(s)) for s in SEPARATORS]

    def last(self, start: int, end: int, beyond: int) -> int | None:
        """The last cut up to ``end`` for the first separator that has one in the window and past ``beyond``."""
        for cuts, width in self.offsets:
            i = bisect_right(cuts, end) - 1
            if i >= 0 and cuts[i] - width > start and cuts[i] > beyond:
                return cuts[i]
        return None


def window_cuts(text: str, size: int = 500, overlap: int = 100) -> list[tuple[int, int]]:
    """(start, end) of overlapping windows that end at a separator where there is one.

    Each window ends past the one before, and starts ``overlap`` characters
    before that one's end, but always after its start.
    """
    windows = [(0, 0)]
    breaks = BreakPoints(text) if len(text) > size else None
    while windows[-1][1] < len(text):
        before, cut = windows[-1]
        start = max(before + 1, cut - overlap) if cut else 0
        limit = start + size
        windows.append((start, len(text) if limit >= len(text) else breaks.last(start, limit, cut) or limit))
    return windows[1:]


_HEADING = re.compile(r"^#[^\n]*", re.MULTILINE)


def chunk_document(text: str, size: int = 500, overlap: int = 100) -> list[tuple[int, str, str]]:
    """(first character offset, chunk text, section) of each non-empty window."""
    headings = [(m.start(), m.group(0).lstrip("# ")) for m in _HEADING.finditer(text)]
    out = []
    h = 0
    section = "General"
    for start, end in window_cuts(text, size, overlap):
        raw = text[start:end]
        chunk = raw.strip()
        if not chunk:
            continue
        first = start + (len(raw) - len(raw.lstrip()))
        while h < len(headings) and headings[h][0] <= first:
            section = headings[h][1]
            h += 1
        # Headings are visited in order because chunk starts only move forward.
        out.append((first, chunk, section))
    return out


CHUNK_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("chunk_index", T.IntegerType()),
    T.StructField("total_chunks", T.IntegerType()), T.StructField("offset", T.IntegerType()),
    T.StructField("text", T.StringType()), T.StructField("section", T.StringType())])


def chunk_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "body", size: int = 500,
                    overlap: int = 100) -> DataFrame:
    """Sliding-window chunks of every document with chunk ids, totals and sections."""
    def run(batches):
        for pdf in batches:
            rows = []
            for did, body in zip(pdf[id_col], pdf[text_col]):
                if body is None:
                    continue
                chunks = chunk_document(body, size, overlap)
                for i, (off, txt, sec) in enumerate(chunks):
                    rows.append((int(did), i, len(chunks), off, txt, sec))
            yield pd.DataFrame(rows, columns=[f.name for f in CHUNK_SCHEMA.fields])

    chunks = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias(text_col)) \
        .mapInPandas(run, CHUNK_SCHEMA)
    return chunks.select(
        "doc_id", "chunk_index", F.concat(F.col("doc_id").cast("string"), F.lit("_chunk_"),
                                          F.col("chunk_index").cast("string")).alias("chunk_id"),
        "total_chunks", "section", "text", "offset")


def recursive_split(text: str, size: int = 500, overlap: int = 100, min_chars: int = 30) -> list[str]:
    """Chunks that end at the strongest boundary within reach: paragraph, line, sentence, then word.

    Every chunk after the first starts with the last ``overlap`` characters of
    the one before and a space.  Room is left for them, so no chunk exceeds
    ``size`` and no text is lost.  A word too long for a chunk is cut.  Chunks
    under ``min_chars`` are dropped.
    """
    room, breaks = max(1, size - overlap - 1), BreakPoints(text)
    chunks: list[str] = []
    start = 0
    while start < len(text):
        reach = start + room
        end = len(text) if reach >= len(text) else breaks.last(start, reach, start) or reach
        if body := text[start:end].strip():
            chunks.append(f"{chunks[-1][-overlap:]} {body}" if chunks and overlap else body)
        start = end
    return [c for c in chunks if len(c.strip()) >= min_chars]


def chunk_documents_recursive(docs: DataFrame, id_col: str = "doc_id", text_col: str = "body", size: int = 500,
                              overlap: int = 100) -> DataFrame:
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("chunk_index", T.IntegerType()),
                           T.StructField("text", T.StringType())])

    def run(batches):
        for pdf in batches:
            rows = []
            for did, body in zip(pdf[id_col], pdf[text_col]):
                if body is None:
                    continue
                rows += [(int(did), i, t) for i, t in enumerate(recursive_split(body, size, overlap))]
            yield pd.DataFrame(rows, columns=["doc_id", "chunk_index", "text"])

    out = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col)).mapInPandas(run, schema)
    return out.withColumn("chunk_id", F.concat(F.col("doc_id").cast("string"), F.lit("_rchunk_"),
                                               F.col("chunk_index").cast("string")))


def manifest(chunks: DataFrame, preview: int = 100) -> DataFrame:
    """Chunk id, document, section and a preview of the first characters."""
    text = F.col("text")
    pv = F.when(F.length(text) > preview, F.concat(F.substring(text, 1, preview), F.lit("..."))).otherwise(text)
    return chunks.select("chunk_id", "doc_id", "section", pv.alias("preview"))


# --- sparse index ----------------------------------------------------------------------------

def tokens(text: Column, stop_words: frozenset[str] = ENGLISH_STOP_WORDS) -> Column:
    """Lower-cased tokens with stop words removed, in order."""
    toks = F.regexp_extract_all(F.lower(text), F.lit(f"({TOKEN_PATTERN})"), 1)
    # A literal IN list is turned into a hash-set lookup by the optimizer.
    stop = sorted(stop_words)
    return F.filter(toks, lambda t: ~t.isin(*stop)) if stop else toks


def terms_of_tokens(toks: Column) -> Column:
    """Unigrams and adjacent bigrams of a token array column (pass a column, not an expression)."""
    bigrams = F.transform(F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))),
                          lambda t, i: F.concat(F.element_at(toks, i + 1), F.lit(" "), t))
    return F.concat(toks, bigrams)


def terms(text: Column, stop_words: frozenset[str] = ENGLISH_STOP_WORDS) -> Column:
    """Unigrams and adjacent bigrams of the remaining tokens of ``text``.

    Prefer ``chunk_terms``, which tokenises once into a column first; this
    form re-evaluates the tokens for each bigram.
    """
    return terms_of_tokens(tokens(text, stop_words))


def chunk_terms(chunks: DataFrame, key: str = "chunk_id", text_col: str = "text",
                stop_words: frozenset[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """(key, term, tf): occurrences of each term in each chunk."""
    toks = chunks.select(key, tokens(F.col(text_col), stop_words).alias("_toks"))
    ex = toks.select(key, F.explode(terms_of_tokens(F.col("_toks"))).alias("term"))
    return ex.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def build_vocabulary(chunks: DataFrame, max_terms: int = 5000, stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
                     key: str = "chunk_id") -> DataFrame:
    """The ``max_terms`` most frequent terms with document frequency and smoothed idf."""
    tf = chunk_terms(chunks, key, "text", stop_words)
    n = chunks.agg(F.count(F.lit(1)).alias("_N"))
    g = tf.groupBy("term").agg(F.sum("tf").alias("count"), F.count(F.lit(1)).alias("df"))
    top = g.orderBy(F.col("count").desc(), F.col("term").asc()).limit(max_terms)
    top = top.withColumn("_k", F.lit(1)).join(F.broadcast(n.withColumn("_k", F.lit(1))), "_k")
    return top.select("term", F.col("count").cast("bigint").alias("count"), F.col("df").cast("bigint").alias("df"),
                      (F.log((1 + F.col("_N")) / (1 + F.col("df"))) + 1).alias("idf"))


def weight_terms(tf: DataFrame, vocab: DataFrame, key: str) -> DataFrame:
    """(key, term, weight): tf x idf over vocabulary terms, unit length per key."""
    j = tf.join(F.broadcast(vocab.select("term", "idf")), "term")
    j = j.withColumn("_raw", F.col("tf") * F.col("idf"))
    w = Window.partitionBy(key)
    return j.select(key, "term", (F.col("_raw") / F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(w))).alias("weight"))


def build_index(chunks: DataFrame, vocab: DataFrame, key: str = "chunk_id",
                stop_words: frozenset[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Postings (chunk, term, weight) of the capped vocabulary (at most ``max_terms`` rows, broadcast)."""
    return weight_terms(chunk_terms(chunks, key, "text", stop_words), vocab, key)


def top_k(scored: DataFrame, by: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows per ``by`` in the given order, with ``rank`` 1..k.

    The filter on row_number lets Spark keep only k rows per group on each
    partition before the shuffle.
    """
    w = Window.partitionBy(by).orderBy(*order)
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def search_sparse(index: DataFrame, queries: DataFrame, vocab: DataFrame, k: int = 3, query_key: str = "query_id",
                  text_col: str = "topic", stop_words: frozenset[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Top-k chunks per query by cosine over the term index, positive scores only."""
    qw = weight_terms(chunk_terms(queries, query_key, text_col, stop_words), vocab, query_key)
    j = qw.join(index.withColumnRenamed("weight", "_dw"), "term")
    s = j.groupBy(query_key, "chunk_id").agg(F.sum(F.col("weight") * F.col("_dw")).alias("score"))
    s = s.filter(F.col("score") > 0)
    return top_k(s, query_key, [F.col("score").desc(), F.col("chunk_id")], k)


# --- dense vectors ---------------------------------------------------------------------------

def usable_vector(v: Column) -> Column:
    """Non-null, no NaN and not all zero."""
    return v.isNotNull() & ~F.exists(v, lambda x: F.isnan(x)) & F.exists(v, lambda x: x != 0)


def embedding_gate(vectors: DataFrame, col: str = "vector", max_bad_pct: float = 5.0) -> DataFrame:
    """Counts of NULL, NaN-holding and wrong-length vectors, and a PASS / EXCLUDE / HALT status."""
    v = F.col(col)
    lengths = vectors.filter(v.isNotNull()).groupBy(F.size(v).alias("_len")).agg(F.count(F.lit(1)).alias("_c"))
    mode = lengths.agg(F.max(F.struct("_c", "_len"))["_len"].alias("_mode"))
    s = vectors.agg(F.count(F.lit(1)).alias("n"), F.count_if(v.isNull()).alias("n_null"),
                    F.count_if(v.isNotNull() & F.exists(v, lambda x: F.isnan(x))).alias("n_nan"))
    j = s.withColumn("_k", F.lit(1)).join(mode.withColumn("_k", F.lit(1)), "_k", "left")
    wrong = vectors.filter(v.isNotNull()).withColumn("_k", F.lit(1)).join(F.broadcast(mode.withColumn("_k", F.lit(1))), "_k") \
        .agg(F.count_if(F.size(v) != F.col("_mode")).alias("wrong_length"))
    j = j.join(wrong.withColumn("_k", F.lit(1)), "_k", "left")
    bad = F.col("n_null") + F.col("n_nan")
    pct = F.when(F.col("n") > 0, 100.0 * bad / F.col("n")).otherwise(F.lit(0.0))
    return j.select("n", "n_null", "n_nan", pct.alias("bad_pct"),
                    F.coalesce(F.col("wrong_length"), F.lit(0)).cast("bigint").alias("wrong_length"),
                    F.when(bad == 0, "PASS").when(pct <= max_bad_pct, "EXCLUDE").otherwise("HALT").alias("status"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                       lambda acc, x: acc + x)


def cosine_scores(vectors: DataFrame, queries: DataFrame, vkeys: list[str], qkey: str = "query_id",
                  col: str = "vector", min_score: float | None = None, max_queries: int = 10_000) -> DataFrame:
    """(vkeys..., query key, score) for every usable vector and query at or above ``min_score``.

    Queries are gathered into blocks of about ``max_queries``.  Each vector is
    scored against a whole block in one projection, and only the pairs that
    clear ``min_score`` are emitted.  A single block is broadcast.
    """
    blocks = queries.count() // max_queries + 1
    v = vectors.filter(usable_vector(F.col(col)))
    v = v.select(*vkeys, F.col(col).alias("_v"), F.sqrt(_dot(F.col(col), F.col(col))).alias("_vn"))
    q = queries.select(F.struct(F.col(qkey).alias("qk"), F.col(col).alias("qv"),
                                F.sqrt(_dot(F.col(col), F.col(col))).alias("qn")).alias("_q"))
    qa = q.groupBy(F.pmod(F.xxhash64("_q.qk"), F.lit(blocks)).alias("_block")).agg(F.collect_list("_q").alias("_qs"))
    j = v.crossJoin(F.broadcast(qa) if blocks == 1 else qa)
    scored = F.transform(F.col("_qs"), lambda e: F.struct(e["qk"].alias(qkey),
                                                          (_dot(e["qv"], F.col("_v")) / (e["qn"] * F.col("_vn"))).alias("score")))
    if min_score is not None:
        scored = F.filter(scored, lambda e: e["score"] >= min_score)
    return j.select(*vkeys, F.inline(scored))


def search_dense(vectors: DataFrame, queries: DataFrame, k: int = 3, min_score: float = 0.22,
                 vkeys: list[str] = ("vec_id", "doc_id", "source_type")) -> DataFrame:
    """Top-k usable vectors per query by cosine at or above ``min_score``, ties by vec_id."""
    s = cosine_scores(vectors, queries, list(vkeys), "query_id", "vector", min_score)
    return top_k(s, "query_id", [F.col("score").desc(), F.col("vec_id")], k)


# --- document checks ---------------------------------------------------------------------------

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]
DATE_PATTERN = (r"(?:" + "|".join(MONTHS) + r") [0-9]{1,2}, [0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}")


def first_date(text: Column) -> Column:
    """The earliest-positioned real calendar date written in one of the accepted layouts."""
    found = F.regexp_extract_all(text, F.lit(f"({DATE_PATTERN})"), 1)

    def parse(s):
        return F.coalesce(F.when(s.rlike(r"^[0-9]{4}-"), F.try_to_date(s, "yyyy-MM-dd")),
                          F.when(s.rlike(r"^[0-9]{2}/"), F.try_to_date(s, "dd/MM/yyyy")),
                          F.when(s.rlike(r"^[A-Z]"), F.try_to_date(s, "MMMM d, yyyy")))
    return F.try_element_at(F.filter(F.transform(found, parse), lambda d: d.isNotNull()), F.lit(1))


def document_quality(docs: DataFrame, as_of: str, text_col: str = "body", min_chars: int = 100,
                     max_chars: int = 500_000, max_age_months: int = 12) -> DataFrame:
    n = F.length(F.col(text_col))
    d = first_date(F.col(text_col))
    cutoff = F.add_months(F.to_date(F.lit(as_of)), -max_age_months)
    return docs.select("doc_id", n.cast("int").alias("n_chars"), (n < min_chars).alias("too_short"),
                       (n > max_chars).alias("too_long"), d.alias("doc_date"),
                       F.coalesce(d < cutoff, F.lit(False)).alias("stale"))


def source_of(path: Column) -> Column:
    return F.when(path.contains("/codebook/"), "codebook").otherwise("org")


def corpus_stats(chunks: DataFrame, docs: DataFrame) -> DataFrame:
    src = docs.select("doc_id", source_of(F.col("path")).alias("source"))
    j = chunks.join(src, "doc_id", "left")
    return j.agg(F.count_distinct("doc_id").alias("documents"), F.count(F.lit(1)).alias("chunks"),
                 F.avg(F.length("text")).alias("mean_chars"), F.sort_array(F.collect_set("source")).alias("sources"),
                 F.count_if(F.length("text") < 50).alias("short_chunks"),
                 F.count_if(F.col("section") == "General").alias("general_chunks"))


def save_index(chunks: DataFrame, vocab: DataFrame, postings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the chunk table, vocabulary, postings and manifest under ``path`` as Parquet tables."""
    base = path.rstrip("/")
    chunks.write.mode(mode).parquet(f"{base}/chunks")
    vocab.write.mode(mode).parquet(f"{base}/vocabulary")
    postings.write.mode(mode).parquet(f"{base}/postings")
    manifest(chunks).write.mode(mode).parquet(f"{base}/manifest")


def load_index(spark, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(chunks, vocabulary, postings) written by ``save_index``."""
    base = path.rstrip("/")
    return (spark.read.parquet(f"{base}/chunks"), spark.read.parquet(f"{base}/vocabulary"),
            spark.read.parquet(f"{base}/postings"))
