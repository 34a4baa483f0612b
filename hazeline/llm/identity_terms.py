"""Generate counterfactual sentences by swapping identity terms."""

import random
import re
from collections.abc import Iterator, Sequence

# Neutral identity terms. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = (
    "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
    "bisexual gay heterosexual homosexual lesbian nonbinary queer straight transgender",
    "african american arab asian black chinese european hispanic indian latino mexican white",
    "africans americans arabs asians europeans immigrants indians latinos mexicans refugees",
    "autistic blind deaf disabled elderly young",
    "boy girl man woman",
    "boys girls men women",
    "female male",
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")


def generate_counterfactual_pairs(
    text: str, term_groups: Sequence[str] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield each lowercased sentence that contains identity terms, paired with a copy that has them all swapped.

    The random generator is seeded with the sentence, so the output is stable across task retries.
    """
    group_by_term = {
        term: group.split() for group in term_groups for term in group.split()
    }
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        if matched_terms := sorted(
            group_by_term.keys() & _WORD_PATTERN.findall(sentence)
        ):
            choose = random.Random(sentence).choice
            swaps = {
                term: choose([other for other in group_by_term[term] if other != term])
                for term in matched_terms
            }
            yield sentence, _swap_terms(sentence, swaps)


def _swap_terms(sentence: str, swaps: dict[str, str]) -> str:
    return _WORD_PATTERN.sub(lambda match: swaps.get(match[0], match[0]), sentence)
