"""Brute-force reference implementation of the license scan, without cue prefiltering or joins.

Matches every template against every text with a sliding window, and searches parent directories for inherited licenses.
"""

import math
import re
from collections import Counter
from pathlib import PurePosixPath

from stocktide.llm.license_templates import TEMPLATES


def tokenize(text):
    return re.findall(r"[^\W_]+(?:\.\d+)*", text.lower())


def count_terms(tokens):
    return Counter([*tokens, *map(" ".join, zip(tokens, tokens[1:]))])


DOCUMENT_FREQUENCIES = Counter(
    term
    for term, _ in {
        (term, spdx) for spdx, text in TEMPLATES for term in count_terms(tokenize(text))
    }
)
LICENSE_COUNT = len(dict(TEMPLATES))


def unit_vector(tokens):
    counts = count_terms(tokens).items()
    weights = {
        term: (1 + math.log(n))
        * math.log((LICENSE_COUNT + 2) / (DOCUMENT_FREQUENCIES[term] + 1))
        for term, n in counts
    }
    norm = math.hypot(*weights.values())
    return {term: weight / norm for term, weight in weights.items()}


TEMPLATE_VECTORS = [
    (spdx, len(tokenize(text)), unit_vector(tokenize(text))) for spdx, text in TEMPLATES
]


def cosine_similarity(tokens, template_vector):
    return sum(
        weight * template_vector.get(term, 0)
        for term, weight in unit_vector(tokens).items()
    )


def reference_best_match(passage):
    return max(
        (cosine_similarity(tokenize(passage), vector), spdx)
        for spdx, _, vector in TEMPLATE_VECTORS
    )


def detect_license(text):
    """Return the license whose template best matches any token window, or None below the similarity threshold.

    Ties go to the longest template.
    """
    tokens = tokenize(text)
    similarity, _, spdx = max(
        (
            round(cosine_similarity(tokens[start : start + length], vector), 9),
            length,
            spdx,
        )
        for spdx, length, vector in TEMPLATE_VECTORS
        for start in range(max(1, len(tokens) - length + 1))
    )
    return spdx if similarity >= 0.7 else None


def reference_scan(files):
    """Return each file's license and its source path, given a mapping of (repository, path) to text."""
    detected_licenses = {
        file_key: detect_license(text) for file_key, text in files.items()
    }

    def resolve_license(repository, path):
        if detected_licenses[repository, path]:
            return detected_licenses[repository, path], path
        for license_path in (
            str(directory / "LICENSE") for directory in PurePosixPath(path).parents
        ):
            if (repository, license_path) in files:
                return (
                    detected_licenses[repository, license_path] or "NOASSERTION",
                    license_path,
                )
        return None, None

    return {file_key: resolve_license(*file_key) for file_key in files}
