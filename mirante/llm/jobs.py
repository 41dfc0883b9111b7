"""Jobs that run each operator on its full input table with production settings."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from mirante.llm.decontamination import compute_benchmark_overlap
from mirante.llm.exact_dedup import find_exact_duplicates
from mirante.llm.html_text import extract_main_text
from mirante.llm.infilling import fill_in_middle, restored
from mirante.llm.jaccard import jaccard_join
from mirante.llm.licenses import scan_licenses
from mirante.llm.line_dedup import remove_repeated_lines
from mirante.llm.negatives import mine_hard_negatives
from mirante.llm.packing import assemble_sequences, best_fit_pack, tokenize_into_pieces
from mirante.llm.quality import Model, quality_score, train
from mirante.llm.suffix_dedup import remove_repeated_passages
from mirante.llm.tables import read_corpus
from mirante.llm.token_counts import count_tokens
from mirante.llm.url_filter import classify_urls
from mirante.llm.vocabularies import resolve_tokenizer_path

# Each rule is (action, host, path prefix).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

MIN_QUALITY_SCORE = 0.3
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2

# Embeddings whose id is a multiple of this value are used as anchors.
ANCHOR_ID_INTERVAL = 100


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the URL rules, and block the aliases of blocked pages."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["action", "host", "path"])
    )
    return classify_urls(read_corpus(spark, data_dir, "pages"), rules)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license texts and notices in every document, with their coverage and spans."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids that are held out from training to evaluate the model."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> Model:
    """Train the quality model on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    return train(
        read_corpus(spark, data_dir, "documents"), labels.where(~is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on the labelled documents and score every document."""
    documents = read_corpus(spark, data_dir, "documents")
    score = quality_score(spark, quality_model(spark, data_dir), col("text"))
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    return jaccard_join(read_corpus(spark, data_dir, "documents")).members


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier, and report statistics for each document."""
    return remove_repeated_passages(
        read_corpus(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, in matched words and matched benchmark items."""
    overlap = compute_benchmark_overlap(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(hit_words) AS bigint) AS n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in every document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_corpus(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def _tokenize_for_packing(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return tokenize_into_pieces(
        documents,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_ID,
    )


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packed training sequences, with their token ids and source documents."""
    return assemble_sequences(
        best_fit_pack(_tokenize_for_packing(documents, tokenizer_dir), SEQUENCE_TOKENS)
    )


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = _tokenize_for_packing(documents, tokenizer_dir)
    return best_fit_pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, splitting only those that exceed the sequence length."""
    return packing_plan(read_corpus(spark, data_dir, "documents"), tokenizer_dir)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark which one to keep in each group."""
    return find_exact_duplicates(
        read_corpus(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines that occur in five or more documents, and report statistics for each document."""
    return remove_repeated_lines(read_corpus(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )


def infilling_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle transform to 90% of documents, with digests to verify a lossless round trip."""
    samples = fill_in_middle(read_corpus(spark, data_dir, "documents"))
    restored_text = restored(col("output"), col("form"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored_text, 256),
    }
    return samples.withColumns(digests).drop("output")


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine (anchor, positive, hard negative) triples, using every 100th id as an anchor."""
    return mine_hard_negatives(embeddings, col("vec_id") % ANCHOR_ID_INTERVAL == 0)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find its best positives and the rows with other labels that score close to them."""
    return training_triples(read_corpus(spark, data_dir, "embeddings"))


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        page_texts,
        document_licenses,
        quality_scores,
        exact_copy_groups,
        near_copy_groups,
        repeated_passages,
        contamination_report,
        document_token_counts,
        packed_pieces,
        repeated_lines,
        infilling_samples,
        hard_negatives,
    )
}
