"""Corpus operators with their production settings, each run on a full table from a directory of Parquet tables.

Where a result can be expressed in SQL, a constant next to the query holds a brute-force DuckDB reference version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.collocations import mine_collocations
from fleetlens.llm.decontamination import find_contamination
from fleetlens.llm.documents import WORD_PATTERN
from fleetlens.llm.line_dedup import remove_boilerplate
from fleetlens.llm.minhash import SimilarityConfig, find_near_duplicates
from fleetlens.llm.neighbours import SearchConfig, nearest_neighbours
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.quality import evaluate_quality
from fleetlens.llm.substring_dedup import remove_repeated_passages
from fleetlens.llm.token_counts import UnigramModel, count_tokens
from fleetlens.llm.token_files import read_token_files, write_token_files
from fleetlens.llm.tokens import vocabulary_file
from fleetlens.llm.toxicity import SeverityModel, collect_examples, score_severity
from fleetlens.llm.url_filter import classify_urls
from fleetlens.storage import new_shared_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, vocabulary_file("byte_bpe_50k.json"), capacity=2048, end_id=0
    ).drop("ids")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity (0 to 3) with a model trained on the subset with binary labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return score_severity(
        docs, SeverityModel.fit(collect_examples(docs, labels).graded_by_cues(levels=3))
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matching item ids."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORDS = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"

CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS w, least(len(w), 13) AS width FROM benchmark),
patterns AS (
    SELECT item_id, unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS run
    FROM items WHERE width > 0),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(w) - width + 2)) AS start,
        unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS run
    FROM docs JOIN (SELECT DISTINCT width FROM items) ON width BETWEEN 1 AND len(w)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM runs JOIN patterns USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(w), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using 4-word shingles and an 80% similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, SimilarityConfig(shingle_words=4, percent=80)
    ).drop("key")


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '{WORD_PATTERN}') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS run
    FROM docs WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(run) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (run)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reach AS (SELECT doc_id, doc_id AS one FROM docs UNION SELECT doc_id, other FROM reach JOIN links USING (one))
SELECT doc_id, size AS n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources."""
    cleaned = remove_boilerplate(
        read_table(spark, data_dir, "documents"), site="source", min_sites=10
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


WITHOUT_BOILERPLATE_SQL = r"""
WITH numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')),
lines AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM numbered),
spread AS (SELECT content, content != '' AND count(DISTINCT [source]) >= 10 AS removed FROM lines GROUP BY content),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS rest,
        count(*) AS n_all, count(*) FILTER (removed) AS n_removed
    FROM lines JOIN spread USING (content) GROUP BY doc_id)
SELECT doc_id, coalesce(rest, text) AS text, coalesce(n_all, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized corpus to a new folder in shared storage, then read it back and summarise each document."""
    output_dir = new_shared_path(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        vocabulary_file("word_bpe_49k.json"),
        end_id=1,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using a unigram model with a 32,000-piece vocabulary."""
    model = UnigramModel.from_sentencepiece(vocabulary_file("piece_bpe_32k.model"))
    return count_tokens(read_table(spark, data_dir, "documents"), model)


URL_RULES_SQL = """
SELECT * FROM (VALUES
    ('allow', 'com', '/'),
    ('block', 'example.com', '/en/'),
    ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'),
    ('block', 'net', '/fr/')) AS rules(action, host, path)
"""


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most specific rule matching each page's URL and whether the page is allowed."""
    return classify_urls(read_table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL))


URL_VERDICTS_SQL = f"""
WITH parsed AS (
    SELECT page_id, regexp_extract({_LOWER_TEXT}, '://([^/?#]*)', 1) AS host,
        regexp_extract(coalesce(text, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM (SELECT page_id, url AS text FROM pages))
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(action, 'allow') AS verdict
FROM parsed p LEFT JOIN ({URL_RULES_SQL}) r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filters for its language and source."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def _repeated_words_sql(width: int, partition_by: str) -> str:
    """Build SQL for the word positions covered by ``width``-word n-grams repeated within a ``partition_by`` group."""
    return f"""
    SELECT DISTINCT doc_id, unnest(range(start, start + {width})) AS place FROM (
        SELECT * FROM (
            SELECT doc_id, unnest(range(1, len(w) - {width} + 2)) AS start,
                unnest([array_to_string(w[i:i + {width} - 1], ' ') FOR i IN range(1, len(w) - {width} + 2)]) AS run
            FROM docs)
        QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1)"""


QUALITY_COUNTS_SQL = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS w,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents),
repeats AS (SELECT doc_id, count(*) AS n FROM ({_repeated_words_sql(8, "doc_id, run")}) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35+ words and return per-document word counts and a hash of the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    remaining_words = F.array_join(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), " "
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_words, 256).alias("kept_sha256"),
    )


WITHOUT_REPEATED_PASSAGES_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS w FROM documents),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM docs)
    ANTI JOIN ({_repeated_words_sql(35, "run")}) USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the five nearest neighbours of each vector whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), SearchConfig(k=5)
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    docs = read_table(spark, data_dir, "documents")
    return mine_collocations(
        docs, max_words=4, min_count=30, covered_percent=80, top=2000
    )


COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex({_LOWER_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
starts AS (SELECT lang, unnest([w[i:i + 3] FOR i IN range(1, len(w) + 1)]) AS w FROM pieces),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([w[:size] FOR size IN range(1, len(w) + 1)]) AS words FROM starts)
    GROUP BY ALL HAVING f >= 30),
inner_phrases AS (
    SELECT lang, len(words) AS outer_size, f AS outer_f,
        unnest([words[:2], words[2:3], words[3:4], words[:3], words[2:4]]) AS words
    FROM counts),
cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts c
    WHERE NOT EXISTS (
        FROM inner_phrases i
        WHERE i.lang = c.lang AND i.words = c.words AND outer_size > len(c.words) AND 100 * outer_f >= 80 * c.f)),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, x.f AS l, y.f AS r,
        (2000000::HUGEINT * a // (x.f + y.f))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.words = c.words[:k]
    JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
