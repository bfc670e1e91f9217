"""Detect the license of every file in a directory tree, from its own text or else the nearest ancestor license file.

A license header can appear anywhere in a file, so every sentence, every paragraph and the full text are compared with
the templates by cosine similarity of sparse TF-IDF vectors. Document frequencies are computed over all files.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzgauge.llm.arrays import lengths_to_offsets, concat_ranges, slice_by_size
from buzzgauge.llm.columns import doc_id, map_texts
from buzzgauge.llm.fitting import sum_over_corpus
from buzzgauge.llm.license_templates import (
    PROPRIETARY,
    LicenseTemplate,
    standard_templates,
)
from buzzgauge.llm.words import TokenizedTexts, hash_strings, lookup_indices
from buzzgauge.operators.lookups import lookup_join
from buzzgauge.session import materialize

MIN_COSINE = 0.8
# Assigned to a license file that matches no template. It is inherited too, so it overrides ancestor licenses.
UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)^(licen[cs]e|copying|unlicense)([-_][\w.]*|\.(txt|md|rst|lesser))?$"
)
# Stop words that can precede the license name in any notice. They get zero weight.
LEAD_IN_WORDS = """
    a an and are available code content distributed file is it licensed made of project provided published released
    software terms the this under work
""".split()

# Document frequencies are counted in a fixed number of hash buckets. One extra, final element holds the file count.
_FREQUENCY_BUCKETS = 2**20
_PASSAGES_PER_CHUNK = 5000
_NORMALIZATION_RULES = [
    (r"(\d)\.(\d)", r"\1_\2"),
    ("licenc", "licens"),
    (r"[^\pL\pN_]+", " "),
]
# A paragraph ends at a line without letters or digits, such as a blank comment line.
_SENTENCE_END = r"\n|[.;]\s"
_PARAGRAPH_END = r"\n[^\pL\pN\n]*\n"
_MATCH_SCHEMA = "struct<license: string, similarity: double, passage: string>"


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the license of each row of `files_df`, which needs `doc_id`, `text` and a slash-separated `path`.

    Returns `doc_id`, `path`, `license`, its `origin` (`own`, `inherited` or `none`), the `similarity` of the match,
    the `license_path` of the file that declares it and, for a file's own license, the matching `passage`.

    If a text has several matches, the most similar is used, but any license grant takes precedence over a proprietary
    notice. Multiple license files in a folder are combined as alternatives, e.g. `Apache-2.0 OR MIT`. A file without a
    path neither inherits nor propagates a license. When scanning several projects, prefix paths with the project name.
    """
    matcher = _TemplateMatcher(
        templates or standard_templates(), _inverse_frequencies(files_df), min_cosine
    )
    scanned_df = files_df.select(
        doc_id(), "path", map_texts(matcher.best_matches, _MATCH_SCHEMA).alias("own")
    )
    path_parts = F.array_remove(F.array_remove(F.split("path", "/"), ""), ".")
    folder = F.array_join(
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))), "/"
    )
    is_license_file = F.try_element_at(path_parts, F.lit(-1)).rlike(
        LICENSE_FILE_PATTERN
    )
    own_license = F.coalesce(
        "own.license", F.when(is_license_file, F.lit(UNRECOGNISED))
    )
    tree_df = scanned_df.withColumns(
        {
            "folder": folder,
            "is_license_file": is_license_file,
            "own_license": own_license,
        }
    )
    tree_df = materialize(tree_df)

    resolved_df = lookup_join(
        tree_df, materialize(_find_nearest_licenses(tree_df)), ["folder"], "left"
    )
    has_own_license = F.col("own_license").isNotNull()

    def resolve_field(own_value: Column, field_name: str) -> Column:
        return (
            F.when(has_own_license, own_value)
            .otherwise(F.col("above")[field_name])
            .alias(field_name)
        )

    return resolved_df.select(
        "doc_id",
        "path",
        resolve_field(F.col("own_license"), "license"),
        F.when(has_own_license, "own")
        .when(F.col("above").isNotNull(), "inherited")
        .otherwise("none")
        .alias("origin"),
        resolve_field(F.col("own.similarity"), "similarity"),
        resolve_field(F.col("path"), "license_path"),
        "own.passage",
    )


def _find_nearest_licenses(df: DataFrame) -> DataFrame:
    """Return the nearest license for each `folder` that has license files in it or in one of its ancestors."""
    summary = F.struct(
        F.array_join(F.sort_array(F.collect_set("own_license")), " OR ").alias(
            "license"
        ),
        F.min("own.similarity").alias("similarity"),
        F.min("path").alias("license_path"),
    )
    licenses_df = (
        df.filter("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(summary.alias("above"))
    )
    depths = F.explode(F.sequence(F.lit(0), F.size(F.split("folder", "/"))))
    folders_df = df.select("folder").dropna().distinct().withColumn("depth", depths)
    ancestors_df = folders_df.withColumn(
        "ancestor", F.expr("substring_index(folder, '/', depth)")
    )
    matched_df = lookup_join(ancestors_df, licenses_df, ["ancestor"])
    return matched_df.groupBy("folder").agg(F.max_by("above", "depth").alias("above"))


def _terms(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.utf8_lower(texts), _NORMALIZATION_RULES)


def _hash_to_buckets(terms: pa.Array) -> np.ndarray:
    return (hash_strings(terms) % np.uint64(_FREQUENCY_BUCKETS)).astype(np.intp)


def _inverse_frequencies(files_df: DataFrame) -> np.ndarray:
    def update_counts(acc: np.ndarray, texts: pa.Array) -> None:
        terms = _terms(texts)
        np.add.at(
            acc, _hash_to_buckets(terms.vocabulary), np.bincount(terms.counted()[1])
        )
        acc[-1] += len(texts)

    counts = sum_over_corpus(files_df, update_counts, _FREQUENCY_BUCKETS + 1)
    return (
        1 + np.log((1 + counts[-1]) / (1 + np.minimum(counts[:-1], counts[-1])))
    ).astype(np.float32)


class _TemplateMatcher:
    """Inverted index that maps each term to its weight in every L2-normalized template vector containing it."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        inverse_frequencies: np.ndarray,
        min_cosine: float,
    ):
        self._inverse_frequencies = inverse_frequencies
        self._min_cosine = min_cosine
        self._licenses = pa.array([template.license for template in templates])
        self._is_grant = np.array(
            [template.license != PROPRIETARY for template in templates]
        )
        terms = _terms(pa.array([template.text for template in templates]))
        template_ids, term_ids, weights = self._unit_vectors(terms)
        term_order = np.argsort(term_ids, kind="stable")
        self._terms = terms.vocabulary.to_pylist()
        self._entries = np.bincount(term_ids)
        self._templates = template_ids[term_order]
        self._weights = weights[term_order]

    def best_matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's best match as a struct of `license`, `similarity` and `passage`, all null if unmatched."""
        candidate_ids = np.flatnonzero(self._could_match(texts))
        text_ids, passages = [candidate_ids], [texts.take(candidate_ids)]
        for pattern in [_PARAGRAPH_END, _SENTENCE_END]:
            parts = pc.split_pattern_regex(passages[0], pattern)
            text_ids.append(candidate_ids[parts.value_parent_indices().to_numpy()])
            passages.append(parts.flatten())
        text_ids, passages = np.concatenate(text_ids), pa.concat_arrays(passages)

        template_ids = np.zeros(len(text_ids), int)
        scores = np.zeros(len(text_ids))
        for chunk in slice_by_size(
            np.ones(len(text_ids), np.int8), _PASSAGES_PER_CHUNK
        ):
            terms = _terms(passages[chunk])
            similarities = self._products(
                terms, *self._unit_vectors(terms), self._weights
            ).round(9)
            template_ids[chunk], scores[chunk] = similarities.argmax(
                axis=1
            ), similarities.max(axis=1)

        matches = np.flatnonzero(scores >= self._min_cosine)
        ranked_matches = matches[
            np.lexsort([-scores[matches], ~self._is_grant[template_ids[matches]]])
        ]
        matched_text_ids, first_indices = np.unique(
            text_ids[ranked_matches], return_index=True
        )
        best_indices = np.full(len(texts), -1)
        best_indices[matched_text_ids] = ranked_matches[first_indices]
        indices = pa.array(best_indices, mask=best_indices < 0)
        fields = [
            values.take(indices)
            for values in [
                self._licenses.take(template_ids),
                pa.array(scores),
                passages,
            ]
        ]
        return pa.StructArray.from_arrays(fields, ["license", "similarity", "passage"])

    def _could_match(self, texts: pa.Array) -> np.ndarray:
        """Prefilter texts: no passage's cosine can exceed a template's norm over the terms present in the full text."""
        terms = _terms(texts)
        text_ids, term_ids, _ = terms.counted()
        squared_norms = self._products(
            terms, text_ids, term_ids, np.ones(len(term_ids)), self._weights**2
        )
        return np.sqrt(squared_norms.max(axis=1)) >= self._min_cosine - 1e-6

    def _unit_vectors(
        self, terms: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized TF-IDF vectors in coordinate (COO) format: text ids, term ids and weights."""
        text_ids, term_ids, counts = terms.counted()
        is_stop_word = lookup_indices(terms.vocabulary, LEAD_IN_WORDS) >= 0
        idf = np.where(
            is_stop_word,
            0,
            self._inverse_frequencies[_hash_to_buckets(terms.vocabulary)],
        )
        weights = (1 + np.log(counts)) * idf[term_ids]
        return (
            text_ids,
            term_ids,
            weights
            / np.maximum(np.sqrt(np.bincount(text_ids, weights**2)), 1e-9)[text_ids],
        )

    def _products(
        self,
        terms: TokenizedTexts,
        text_ids: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
        template_weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the dot products of sparse text vectors with all templates, using the inverted index."""
        vocab_ids = lookup_indices(terms.vocabulary, self._terms)[term_ids]
        text_ids = text_ids[vocab_ids >= 0]
        weights = weights[vocab_ids >= 0]
        vocab_ids = vocab_ids[vocab_ids >= 0]
        counts = self._entries[vocab_ids]
        postings = concat_ranges(lengths_to_offsets(self._entries)[vocab_ids], counts)
        shape = len(terms.lengths), len(self._licenses)
        indices = np.repeat(text_ids, counts) * shape[1] + self._templates[postings]
        products = np.bincount(
            indices,
            np.repeat(weights, counts) * template_weights[postings],
            shape[0] * shape[1],
        )
        return products.reshape(shape)
