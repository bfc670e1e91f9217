"""Learn the words and stems that indicate toxicity from labelled texts in any language.

Inflection and compounding split one insult across many forms, each too rare to detect in a small labelled sample.
Their shared stem pools that evidence and generalises to unseen forms. Since a word can start with a stem by
coincidence, only texts that use the stem with multiple suffixes count as evidence for or against it.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzgauge.llm.abuse_context import SECOND_PERSON_WORDS, tokenize_with_quotes
from buzzgauge.llm.arrays import to_list_array, parent_indices
from buzzgauge.llm.columns import map_texts
from buzzgauge.llm.lexicon import STEM_WILDCARD, MAX_TERM_LENGTH, is_stem
from buzzgauge.llm.words import TokenizedTexts, iter_chunks, lookup_indices

_STEM_LENGTHS = range(4, 9)
_LEAST_TOXIC_TEXTS = 2
_LEAST_BLAME = 0.02
_BLAME_PASSES = 3


def learn_terms(examples: DataFrame, toxic_rate: float, max_terms: int) -> list[str]:
    """Learn up to `max_terms` `Lexicon` terms from a bounded sample with `text` and `label`; none if it is empty."""
    suspects = _keep_most_specific(
        _find_candidate_terms(examples, toxic_rate, max_terms)
    )
    matches_df = examples.filter("label = 1").select(
        map_texts(partial(_match_candidates, suspects), "array<int>")
    )
    return _select_by_attribution(suspects, matches_df.toArrow()[0].combine_chunks())


def _extract_terms(texts: pa.Array) -> TokenizedTexts:
    """Extract each text's distinct words and the stems it uses with multiple suffixes."""
    words = tokenize_with_quotes(texts)
    text_indices, codes, _ = words.counted()
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    forms = [vocabulary]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), STEM_WILDCARD, ""
        )
        forms.append(pc.if_else(lengths > length, stems, vocabulary))
    # Full words are encoded first, so they keep their dictionary codes and stems get higher ones.
    encoded = pa.concat_arrays(forms).dictionary_encode()
    codes_by_word = encoded.indices.to_numpy().reshape(len(forms), len(vocabulary)).T
    all_terms = TokenizedTexts(
        encoded.dictionary,
        codes_by_word[codes].ravel(),
        np.bincount(text_indices, minlength=len(texts)) * len(forms),
    )
    text_indices, codes, suffix_counts = all_terms.counted()
    is_valid = (codes < len(vocabulary)) | (suffix_counts > 1)
    unique_codes, codes = np.unique(codes[is_valid], return_inverse=True)
    return TokenizedTexts(
        encoded.dictionary.take(unique_codes),
        codes,
        np.bincount(text_indices[is_valid], minlength=len(texts)),
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        terms = _extract_terms(chunk["text"])
        is_toxic = chunk["label"].to_numpy()[terms.owners()] == 1
        toxic_counts = np.bincount(
            terms.codes[is_toxic], minlength=len(terms.vocabulary)
        )
        yield pa.record_batch(
            {
                "term": terms.vocabulary,
                "toxic": toxic_counts,
                "texts": np.bincount(terms.codes),
            }
        )


def _find_candidate_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> dict[str, int]:
    """Map terms that occur mostly in toxic texts to their toxic document counts, in descending order of count."""
    counts_df = examples.mapInArrow(
        _count_document_frequencies, "term string, toxic bigint, texts bigint"
    )
    candidates_df = (
        counts_df.filter(
            (F.length("term") <= MAX_TERM_LENGTH)
            & ~F.col("term").isin('"', *SECOND_PERSON_WORDS)
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .filter(
            F.col("toxic")
            >= F.greatest(
                F.lit(_LEAST_TOXIC_TEXTS), (F.col("texts") + 1) * (1 + toxic_rate) / 2
            )
        )
    )
    return {
        row.term: row.toxic
        for row in candidates_df.orderBy(F.desc("toxic"), "term")
        .limit(max_terms)
        .collect()
    }


def _broader_stems(term: str) -> list[str]:
    """Return the shorter stems that match everything `term` matches."""
    base = term.removesuffix(STEM_WILDCARD)
    return [
        base[:length] + STEM_WILDCARD for length in _STEM_LENGTHS if length < len(base)
    ]


def _keep_most_specific(suspects: Mapping[str, int]) -> list[str]:
    """Drop candidate stems that have the same toxic count as a more specific term or match a second-person word."""
    excluded = {
        stem
        for term, count in suspects.items()
        for stem in _broader_stems(term)
        if suspects.get(stem) == count
    }
    excluded.update(
        stem for word in SECOND_PERSON_WORDS for stem in _broader_stems(word)
    )
    return [term for term in suspects if term not in excluded]


def _match_candidates(suspects: Sequence[str], texts: pa.Array) -> pa.Array:
    terms = _extract_terms(texts)
    indices = lookup_indices(terms.vocabulary, suspects)[terms.codes]
    return to_list_array(
        indices[indices >= 0],
        np.bincount(terms.owners()[indices >= 0], minlength=len(texts)),
    )


def _select_by_attribution(
    suspects: Sequence[str], matches_by_text: pa.ListArray
) -> list[str]:
    """Drop candidates explained away by stronger ones, such as rare words in a heavily duplicated toxic text.

    Each toxic text distributes one unit of attribution among its candidates, in proportion to their scores from the
    previous iteration. A candidate word is also kept if one of its stems meets the attribution threshold, since only
    full words are matched when misspelled. A stem is dropped if a broader stem scores at least as high, since it would
    capture the forms from which the broader stem's weight is learned.
    """
    term_indices = matches_by_text.flatten().to_numpy()
    text_indices = parent_indices(matches_by_text.value_lengths().to_numpy())
    scores = toxic_counts = np.bincount(term_indices, minlength=len(suspects))
    for _ in range(_BLAME_PASSES):
        scores = np.bincount(
            term_indices,
            scores[term_indices]
            / np.bincount(text_indices, scores[term_indices])[text_indices],
            len(suspects),
        )
    passing_scores = {
        suspects[i]: scores[i]
        for i in np.flatnonzero(scores >= _LEAST_BLAME * toxic_counts)
    }

    def should_keep(term: str) -> bool:
        term_score = passing_scores.get(term, 0)
        broader_score = max(
            (passing_scores.get(stem, 0) for stem in _broader_stems(term)), default=0
        )
        return (
            term_score > broader_score
            if is_stem(term)
            else term_score + broader_score > 0
        )

    return list(filter(should_keep, suspects))
