"""Jobs that run the classifier's measures on the ``documents`` table.

A document is one link-free paragraph; the documents of one source, in
``doc_id`` order, stand for the paragraphs of one page.  ``*_SQL`` constants
are the same results in plain SQL over tables of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions.text import framed_line
from textmill.operators import documents as D
from textmill.session import read_table, shared_folder, shared_scratch
from textmill.sinks.framed import file_name_of, value_of_file_name, write_framed_outputs, write_framed_text
from textmill.sources.framed import read_framed

# Unicode White_Space as a regex class, for the SQL statements.
WS_SQL = "[\\t-\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


DOCUMENT_TEXT_FEATURES_SQL = f"""SELECT doc_id, strlen(text) AS n_bytes,
       len(regexp_split_to_array(text, '{WS_SQL}')) AS n_pieces, length(text) + 2 AS word_count_shipped
FROM documents"""


def document_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes, white-space pieces and shipped word count of each text."""
    return D.text_features(_docs(spark, data_dir))


TRIM_TEXT_SQL = f"""SELECT doc_id,
  regexp_replace(text, '^{WS_SQL}+', '') AS trim_left,
  regexp_replace(text, '{WS_SQL}+$', '') AS trim_right,
  regexp_replace(text, '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS trim_both,
  regexp_replace(text, '^[{WS_SQL[1:-1]}!-/:-@\\[-`{{-~]+|[{WS_SQL[1:-1]}!-/:-@\\[-`{{-~]+$', '', 'g') AS trim_both_punct
FROM documents"""


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space (and punctuation) trims of each text."""
    return D.trims(_docs(spark, data_dir))


FRAMED_EXTRACT_LINES_SQL = """SELECT doc_id, strlen(text) AS n_bytes,
       CAST(strlen(text) AS VARCHAR) || chr(9) || text || chr(10) AS line
FROM documents WHERE text IS NOT NULL AND text <> ''"""


FRAMED_EXTRACT_READ_SQL = """SELECT source, row_number() OVER (PARTITION BY source ORDER BY doc_id) - 1 AS record_no,
       strlen(text) AS n_bytes, text AS content FROM documents WHERE text <> ''"""


def framed_extract_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The texts of each source's extract file, as read back from the files."""
    root = shared_scratch(spark, "source-extracts")
    docs = _docs(spark, data_dir).select(file_name_of("source").alias("file"), "doc_id", "text")
    write_framed_outputs(docs, root, "file", "text", order=("doc_id",))
    return read_framed(spark, root).select(value_of_file_name("file").alias("source"), "record_no", "n_bytes", "content")


def framed_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-framed lines of all non-empty texts, also written as text files."""
    docs = _docs(spark, data_dir)
    write_framed_text(docs, shared_scratch(spark, "framed-lines"), "text")
    return D.framed_lines(docs)


# Stop-word hits and density per document (English list).
_DENSITY = f"""sw AS (SELECT DISTINCT word FROM stop_words WHERE lang = 'English'),
pc AS (SELECT doc_id, unnest(regexp_split_to_array(text, '{WS_SQL}')) AS piece FROM documents WHERE text IS NOT NULL),
h AS (SELECT pc.doc_id, count(*) AS n_pieces, count(sw.word) AS hits FROM pc LEFT JOIN sw ON pc.piece = sw.word
      GROUP BY pc.doc_id),
dens AS (SELECT d.doc_id, d.text, d.lang, d.source, h.n_pieces, h.hits,
                CAST(CAST(h.hits AS FLOAT) / CAST(h.n_pieces AS FLOAT) AS FLOAT) AS density
         FROM documents d LEFT JOIN h ON d.doc_id = h.doc_id),
cls AS (SELECT *, strlen(text) AS length,
  CASE WHEN text IS NULL THEN NULL
       WHEN contains(text, '©') OR contains(text, '&copy') THEN 'bad'
       WHEN strlen(text) < 70 THEN 'short'
       WHEN density >= CAST(0.32 AS FLOAT) THEN CASE WHEN strlen(text) > 200 THEN 'good' ELSE 'neargood' END
       WHEN density >= CAST(0.30 AS FLOAT) THEN 'neargood' ELSE 'bad' END AS class_named,
  CASE WHEN text IS NULL THEN NULL
       WHEN contains(text, '©') OR contains(text, '&copy') THEN 'bad'
       WHEN strlen(text) > 0 THEN 'good' ELSE 'neargood' END AS class_shipped
  FROM dens)"""

STOPWORD_DENSITY_SQL = f"WITH {_DENSITY} SELECT doc_id, n_pieces, hits, density FROM dens"


def stopword_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """English stop-word hits and density of each text."""
    return D.stopword_density(_docs(spark, data_dir), _stops(spark, data_dir)).select(
        "doc_id", "n_pieces", "hits", "density")


DOCUMENT_CLASS_NAMED_SQL = f"WITH {_DENSITY} SELECT doc_id, length, density, class_named, class_shipped FROM cls"


def document_class_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context-free class of each text, named thresholds and as shipped."""
    return D.document_classes(_docs(spark, data_dir), _stops(spark, data_dir)).select(
        "doc_id", "length", "density", "class_named", "class_shipped")


DENSITY_BY_LANGUAGE_SQL = f"""WITH {_DENSITY}
SELECT lang, count(*) AS n_docs, avg(CAST(density AS DOUBLE)) AS mean_density,
       count(*) FILTER (WHERE density >= CAST(0.30 AS FLOAT)) AS n_at_least_030,
       count(*) FILTER (WHERE density >= CAST(0.32 AS FLOAT)) AS n_at_least_032
FROM dens WHERE text IS NOT NULL GROUP BY lang"""


def density_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """English stop-word density distribution per document language."""
    return D.density_by_language(_docs(spark, data_dir), _stops(spark, data_dir))


CLASS_VS_QUALITY_SQL = f"""WITH {_DENSITY}
SELECT l.quality, c.class_named, count(*) AS n_docs FROM cls c JOIN labels l ON c.doc_id = l.doc_id
GROUP BY l.quality, c.class_named"""


def class_vs_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named classes against quality labels of labelled documents."""
    return D.class_vs_quality(_docs(spark, data_dir), _stops(spark, data_dir), read_table(spark, data_dir, "labels"))


def _nb(cls: str, classes: str, after: bool) -> str:
    frame = ("ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING" if after
             else "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")
    fn = "first_value" if after else "last_value"
    return (f"COALESCE({fn}(CASE WHEN {cls} IN ({classes}) THEN {cls} END IGNORE NULLS) "
            f"OVER (PARTITION BY source ORDER BY doc_id {frame}), 'bad')")


_CONTEXT = f"""{_DENSITY},
c0 AS (SELECT doc_id, source, text, COALESCE(class_named, 'bad') AS c0 FROM cls WHERE source IS NOT NULL),
n1 AS (SELECT *, {_nb('c0', "'good','bad'", False)} AS p_gb, {_nb('c0', "'good','bad'", True)} AS n_gb,
              {_nb('c0', "'good','bad','neargood'", False)} AS p_gbn, {_nb('c0', "'good','bad','neargood'", True)} AS n_gbn
       FROM c0),
s AS (SELECT *, CASE WHEN c0 <> 'short' THEN c0
                     WHEN p_gb = 'good' AND n_gb = 'good' THEN 'good'
                     WHEN p_gb = 'bad' AND n_gb = 'bad' THEN 'bad'
                     WHEN (p_gb = 'bad' AND p_gbn = 'neargood') OR (n_gb = 'bad' AND n_gbn = 'neargood') THEN 'good'
                     ELSE 'bad' END AS c2 FROM n1),
n2 AS (SELECT *, {_nb('c2', "'good','bad'", False)} AS p2, {_nb('c2', "'good','bad'", True)} AS n2 FROM s),
fin AS (SELECT doc_id, source, text, c0 AS class_cf,
               CAST(row_number() OVER (PARTITION BY source ORDER BY doc_id) - 1 AS INTEGER) AS position,
               CASE WHEN c2 = 'neargood' THEN CASE WHEN p2 = 'bad' AND n2 = 'bad' THEN 'bad' ELSE 'good' END
                    ELSE c2 END AS class_final FROM n2)"""

CONTEXT_REVISION_SQL = f"WITH {_CONTEXT} SELECT doc_id, source, position, class_cf, class_final FROM fin"


def context_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final classes of documents revised from their neighbours within a source."""
    return D.revised_documents(_docs(spark, data_dir), _stops(spark, data_dir), with_text=False).select(
        "doc_id", "source", "position", "class_cf", "class_final")


PAGE_GOOD_TEXT_SQL = f"""WITH {_CONTEXT}
SELECT source, strlen(content) AS n_bytes, content FROM (
  SELECT source, string_agg(text || ' ', '' ORDER BY doc_id) AS content FROM fin
  WHERE class_final = 'good' GROUP BY source)"""


def page_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: its good documents' texts in order, each followed by a space."""
    return D.source_good_text(D.revised_documents(_docs(spark, data_dir), _stops(spark, data_dir)))


PAGE_GOOD_TEXT_FRAMED_SQL = f"""WITH {_CONTEXT}
SELECT source, 'extract/' || source || '_extract' AS output_name,
       CAST(strlen(content) AS VARCHAR) || chr(9) || content || chr(10) AS line FROM (
  SELECT source, string_agg(text || ' ', '' ORDER BY doc_id) AS content FROM fin
  WHERE class_final = 'good' GROUP BY source)"""


def page_good_text_framed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page contents per source as framed lines, written one output per source.

    ``output_name`` is the file's path in the folder ``page-extracts`` below the
    shared checkpoint folder; a rerun replaces the outputs that it writes and
    leaves others as they are.
    """
    content = D.source_good_text(D.revised_documents(_docs(spark, data_dir), _stops(spark, data_dir)))
    framed = content.select(
        "source",
        F.concat(F.lit("extract/"), F.col("source"), F.lit("_extract")).alias("output_name"),
        framed_line(F.col("content")).alias("line"),
        "content",
    )
    write_framed_outputs(framed, shared_folder(spark, "page-extracts"), "output_name")
    return framed.select("source", "output_name", "line")


ALT_THRESHOLD_EXTRACT_SQL = f"""WITH l AS (
  SELECT doc_id, unnest(string_split(text, chr(10))) AS raw,
         unnest(generate_series(1, len(string_split(text, chr(10))))) AS ln
  FROM documents WHERE text IS NOT NULL
), k AS (
  SELECT doc_id, ln, chunk, strlen(chunk) AS len FROM (
    SELECT doc_id, ln, regexp_replace(raw, '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS chunk FROM l) WHERE chunk <> ''
), t AS (SELECT doc_id, count(*) AS n, sum(len) AS total FROM k GROUP BY doc_id
), r AS (
  SELECT k.doc_id, k.len, t.n, t.total,
         row_number() OVER (PARTITION BY k.doc_id ORDER BY k.len DESC, k.ln) AS rk,
         COALESCE(sum(k.len) OVER (PARTITION BY k.doc_id ORDER BY k.len DESC, k.ln
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS bef
  FROM k JOIN t ON k.doc_id = t.doc_id
), pick AS (
  SELECT doc_id, arg_min(len, rk) AS plen FROM r
  WHERE CAST(CAST(bef AS FLOAT) / CAST(total AS FLOAT) AS FLOAT) >= CAST(0.5 AS FLOAT) OR rk = n GROUP BY doc_id
), th AS (
  SELECT t.doc_id, t.n, t.total, CASE WHEN t.total < 2 THEN t.total ELSE greatest(pick.plen, 100) END AS threshold
  FROM t LEFT JOIN pick ON t.doc_id = pick.doc_id
), ex AS (
  SELECT k.doc_id, string_agg(' ' || k.chunk || ' ', '' ORDER BY k.ln) AS extract
  FROM k JOIN th ON k.doc_id = th.doc_id WHERE k.len >= th.threshold GROUP BY k.doc_id
)
SELECT d.doc_id, CAST(COALESCE(th.n, 0) AS INTEGER) AS n_chunks, CAST(COALESCE(th.total, 0) AS BIGINT) AS total_bytes,
       CAST(COALESCE(th.threshold, 0) AS BIGINT) AS threshold, COALESCE(ex.extract, '') AS extract
FROM documents d LEFT JOIN th ON d.doc_id = th.doc_id LEFT JOIN ex ON d.doc_id = ex.doc_id"""


def alt_threshold_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative extractor: lines at least as long as a per-text length threshold."""
    return D.alt_threshold_extract(_docs(spark, data_dir))


STOPWORD_LIST_DERIVATION_SQL = f"""SELECT lang, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT lang, word, n, row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) AS rank FROM (
    SELECT lang, word, count(*) AS n FROM (
      SELECT lang, unnest(regexp_split_to_array(text, '{WS_SQL}+')) AS word FROM documents
      WHERE lang IS NOT NULL AND text IS NOT NULL) WHERE word <> '' GROUP BY lang, word))
WHERE rank <= 100"""


def stopword_list_derivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 pieces per language as a derived stop-word list."""
    return D.derive_stop_lists(_docs(spark, data_dir))


STOPWORD_HIT_COUNTS_SQL = f"""WITH sw AS (SELECT DISTINCT lang, word FROM stop_words),
pc AS (SELECT doc_id, unnest(regexp_split_to_array(text, '{WS_SQL}')) AS piece FROM documents WHERE text IS NOT NULL),
h AS (SELECT piece, count(*) AS n_hits, count(DISTINCT doc_id) AS n_docs FROM pc
      WHERE piece IN (SELECT word FROM sw) GROUP BY piece)
SELECT sw.lang, sw.word, COALESCE(h.n_hits, 0) AS n_hits, COALESCE(h.n_docs, 0) AS n_docs
FROM sw LEFT JOIN h ON sw.word = h.piece"""


def stopword_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus hits and document counts of every listed stop word."""
    return D.stopword_hit_counts(_docs(spark, data_dir), _stops(spark, data_dir))
