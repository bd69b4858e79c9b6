"""Per-document sums of term values, where each term's value is computed once for the whole corpus.

Each block stores an inverted index of its documents. Its distinct terms are shuffled to hash buckets, where their
values are computed. The values are joined back to the index and summed, weighted by term frequency. Neither texts nor
term sequences are shuffled.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hazecast.llm.blocks import (
    Arrays,
    DocumentBlocks,
    align_responses,
    make_sum_combiner,
)
from hazecast.llm.words import EncodedTexts, run_starts, string_hashes

# Per term, in hash order: the term, its count and its number of postings. Per posting: document and term frequency.
_INDEX_SCHEMA = "term string, count int, postings short, document short, frequency int"


def _build_inverted_index(terms: EncodedTexts, is_counted: np.ndarray) -> Arrays:
    hash_order = np.argsort(string_hashes(terms.vocabulary))
    term_ranks = np.argsort(hash_order)[terms.ids]
    doc_indices = terms.owners
    posting_keys = np.sort(term_ranks * len(is_counted) + doc_indices)
    posting_starts = run_starts(posting_keys)
    posting_terms, posting_docs = np.divmod(
        posting_keys[posting_starts], len(is_counted)
    )
    return {
        "term": terms.vocabulary.take(hash_order),
        "count": np.bincount(
            term_ranks[is_counted[doc_indices]], minlength=len(hash_order)
        ),
        "postings": np.bincount(posting_terms, minlength=len(hash_order)),
        "document": posting_docs,
        "frequency": np.diff(posting_starts, append=len(posting_keys)),
    }


def _aggregate_term_counts(requests: Arrays) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a bucket's distinct terms, their corpus counts, and the dictionary index of each requested term."""
    encoded = requests["term"].dictionary_encode()
    indices = encoded.indices.to_numpy()
    return (
        encoded.dictionary,
        np.bincount(indices, requests["count"].to_numpy()).astype(np.int64),
        indices,
    )


class TermFrequencies:
    """Per-document term frequencies. ``tokenize`` splits an array of texts into terms.

    ``docs`` must have a non-null ``text`` column; any other columns are passed through. If ``counted`` names a boolean
    column, only documents where it is true contribute to the corpus counts.
    """

    def __init__(
        self,
        docs: DataFrame,
        tokenize: Callable[[pa.Array], EncodedTexts],
        counted: str | None = None,
    ):
        self._carried = docs.drop("text").schema
        passthrough_cols = self._carried.names

        def build_index(batch: pa.RecordBatch) -> Arrays:
            is_counted = (
                batch[counted].to_numpy(zero_copy_only=False)
                if counted
                else np.ones(batch.num_rows, bool)
            )
            return {
                name: batch[name] for name in passthrough_cols
            } | _build_inverted_index(tokenize(batch["text"]), is_counted)

        self._blocks = DocumentBlocks(
            docs, f"{self._carried.toDDL()}, {_INDEX_SCHEMA}", build_index
        )
        self._questions = self._blocks.ask(
            ["term", "count"],
            lambda block: (string_hashes(block["term"]), block),
            "term string, count int",
            make_sum_combiner("count"),
        )

    def over_vocabulary(
        self, func: Callable[[pa.Array, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each bucket's distinct terms and their corpus counts, and return the resulting rows."""
        return self._questions.per_bucket(
            lambda requests: func(*_aggregate_term_counts(requests)[:2]), schema
        )

    def sums(
        self, value_fn: Callable[[pa.Array, np.ndarray], Arrays], schema: str
    ) -> DataFrame:
        """Return each document's passthrough columns and the sum of each ``schema`` field over its terms.

        ``value_fn`` receives distinct terms with their corpus counts, and evaluates each term in the corpus once.
        """
        passthrough_cols = self._carried.names
        sum_cols = StructType.fromDDL(schema).names

        def compute_responses(requests: Arrays) -> Arrays:
            terms, counts, indices = _aggregate_term_counts(requests)
            return {
                name: values[indices]
                for name, values in value_fn(terms, counts).items()
            }

        def sum_by_document(block: Arrays, responses: pa.Table) -> Arrays:
            posting_counts, doc_indices, frequencies = (
                block[name].to_numpy() for name in ("postings", "document", "frequency")
            )
            values = align_responses(responses)
            result = {name: block[name] for name in passthrough_cols}
            for name in sum_cols:
                result[name] = np.zeros(
                    len(block[passthrough_cols[0]]), values[name].dtype
                )
                np.add.at(
                    result[name],
                    doc_indices,
                    np.repeat(values[name], posting_counts) * frequencies,
                )
            return result

        responses = self._questions.answer(compute_responses, schema)
        columns = [*passthrough_cols, "postings", "document", "frequency"]
        return self._blocks.unpack(
            columns, responses, sum_by_document, f"{self._carried.toDDL()}, {schema}"
        )
