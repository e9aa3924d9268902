"""Predefined reports on the corpus tables in a data directory, with equivalent DuckDB SQL where possible.

Reports return digests instead of raw text and token ids, so that two runs are cheap to compare.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow import llm
from itemflow.llm.tables import read_corpus_table, read_documents, tokenizer_path
from itemflow.llm.toxicity import THRESHOLD
from itemflow.sources.folders import new_scratch_path

CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
HELD_OUT_FOLD = 2
NUM_SHARDS = 8
ANCHOR_SPACING = 100


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold, which is excluded from training and used for evaluation."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
        == HELD_OUT_FOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, training on the labels of three of the four folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = held_out(CLASSIFIER_FOLDS)
    model = llm.train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return llm.with_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and its number of near-duplicates with the same label."""
    return llm.find_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), within="label"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    pieces = llm.tokenize_into_pieces(read_documents(spark, data_dir), tokenizer_path())
    return llm.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of the four folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = held_out(CLASSIFIER_FOLDS)
    predictions = llm.with_language(
        docs, llm.train_language_identifier(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """For each conversation, hash the turns in its last example and the text selected by all its loss masks."""
    text = F.col("text")
    parsed = llm.expand_conversations(turns, keep_unanswered=True).select(
        "conv_id",
        "example",
        F.when(F.col("is_last"), llm.parse_turns(text)).alias("turns"),
        llm.trainable_text(text, F.col("loss_start"), F.col("loss_end")).alias(
            "target"
        ),
        F.length(text).alias("chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("example", "target")))["target"], ""
    )
    return parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models trained on 6 of 7 folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    train_docs = docs.where(~is_held_out)
    baseline = llm.train_unigram_model(train_docs)
    model = llm.train_context_mixing_model(train_docs)
    docs = llm.with_recollections(docs.select("doc_id", "text"), model.sequels)
    code_length = llm.code_length("text", model, "recalled")
    return llm.unigram_scores(docs, baseline, code_length.alias("cost")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(baseline.tokens).cast("long").alias("train_tokens"),
        "base_score",
        F.col("cost.log10_probability").alias("score"),
        "cost.bits_per_byte",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class."""
    return llm.find_near_duplicates(read_documents(spark, data_dir))


def archived_page_records(
    spark: SparkSession, arc_dir: str, parse_page_id: Callable[[Column], Column]
) -> DataFrame:
    """Convert ARC files to WARC and read back each page's record; the highest page id keeps a duplicate payload.

    ``parse_page_id`` extracts a page's id from its URL. The report fails if any record cannot be converted.
    """
    warc_dir = new_scratch_path(spark, "warc")
    page_id = parse_page_id(F.col("url"))
    largest_id_first = F.struct(page_id.isNull(), F.bitwise_not(page_id))
    llm.convert_arc_to_warc(
        spark, arc_dir, warc_dir, precedence=largest_id_first
    ).require_whole()
    records = llm.read_warc(spark, warc_dir).where("record_type != 'warcinfo'")
    return records.select(
        parse_page_id(F.col("target_uri")).alias("page_id"),
        "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"),
        "record_type",
        parse_page_id(F.col("headers")["warc-refers-to-target-uri"]).alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which benchmark items match."""
    index = llm.build_index(read_documents(spark, data_dir))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return llm.find_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), placed AS (
    SELECT is_item, id, width, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
), windows AS (
    SELECT is_item, id, width, place, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
    FROM placed QUALIFY place + width - 1 <= n_words
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in duplicated 35-word passages, and hash the remaining words."""
    kept_words = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), 0
    )
    return llm.find_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(kept_words, " "), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT doc_id, word, place, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count and clustered by language, source and length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    content = F.coalesce("text", F.lit("")).cast("binary")
    return llm.assign_shards(docs, ["lang", "source", "n_chars"], NUM_SHARDS).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """For every hundredth vector, return its top five positives and up to ten hard negatives per positive."""
    return llm.mine_hard_negatives(embeddings, F.col("vec_id") % ANCHOR_SPACING == 0)


TRAINING_TRIPLES_SQL = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_alike,
        list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM vectors a JOIN vectors b ON a.vec_id % 100 = 0 AND a.vec_id != b.vec_id
), positives AS (
    SELECT * FROM scored WHERE is_alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY -score, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY -n.score, n.vec_id))::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2000 most cohesive phrases of two to five words that occur at least 100 times."""
    return llm.mine_collocations(read_documents(spark, data_dir)).select(
        "lang",
        "rank",
        "phrase",
        F.col("count").alias("a"),
        F.col("left_count").alias("l"),
        F.col("right_count").alias("r"),
        F.col("n_words").alias("n"),
        "score",
    )


TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS (
    SELECT lang, words[place : place + width - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM pieces, range(1, 6) widths(width))
    GROUP BY ALL HAVING f >= 100
), parts AS (
    SELECT lang, words[first : last] AS words, f FROM counts, range(1, 6) firsts(first), range(1, 6) lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts c
    WHERE NOT EXISTS (FROM parts p WHERE p.lang = c.lang AND p.words = c.words AND p.f >= c.f)
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, x.f AS l, y.f AS r, n,
        (1000::HUGEINT * a * n // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN counts x ON x.lang = c.lang AND x.words = c.words[:k]
    JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
