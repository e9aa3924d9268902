"""Text corpus preparation for language model training: filtering, deduplication, mining, packing and sharding."""

import sys

from pyspark import cloudpickle

from itemflow.llm.archives.conversion import convert_arc_to_warc
from itemflow.llm.archives.warc import read_warc
from itemflow.llm.chat import expand_conversations, parse_turns, trainable_text
from itemflow.llm.collocations import mine_collocations
from itemflow.llm.context_mixing import (
    code_length,
    train_context_mixing_model,
    with_code_length,
)
from itemflow.llm.corpus_recall import with_recollections
from itemflow.llm.decontamination import drop_contaminated, find_contamination
from itemflow.llm.e8 import LatticeHash
from itemflow.llm.embedding_dedup import find_similar_embeddings
from itemflow.llm.frequent_phrases import count_frequent_phrases
from itemflow.llm.hard_negatives import mine_hard_negatives
from itemflow.llm.language_id import train_language_identifier, with_language
from itemflow.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from itemflow.llm.packing import assemble_sequences, pack_pieces
from itemflow.llm.positional_index import build_index, find_phrases, open_index
from itemflow.llm.sharding import assign_shards, read_shards, write_shards
from itemflow.llm.substring_dedup import drop_repeated_passages, find_repeated_passages
from itemflow.llm.tokens import tokenize_into_pieces
from itemflow.llm.toxicity import drop_toxic, train_toxicity_model, with_toxicity
from itemflow.llm.unigram import train_unigram_model, unigram_scores

# Pickle by value to ship code with tasks: executors need NumPy, pandas, PyArrow and tokenizers, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "LatticeHash",
    "assemble_sequences",
    "assign_shards",
    "build_index",
    "code_length",
    "convert_arc_to_warc",
    "count_frequent_phrases",
    "drop_contaminated",
    "drop_near_duplicates",
    "drop_repeated_passages",
    "drop_toxic",
    "expand_conversations",
    "find_contamination",
    "find_near_duplicates",
    "find_phrases",
    "find_repeated_passages",
    "find_similar_embeddings",
    "mine_collocations",
    "mine_hard_negatives",
    "open_index",
    "pack_pieces",
    "parse_turns",
    "read_shards",
    "read_warc",
    "tokenize_into_pieces",
    "train_context_mixing_model",
    "train_language_identifier",
    "train_toxicity_model",
    "train_unigram_model",
    "trainable_text",
    "unigram_scores",
    "with_code_length",
    "with_language",
    "with_recollections",
    "with_toxicity",
    "write_shards",
]
