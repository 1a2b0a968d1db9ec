"""Find license notices in texts by patience alignment with templates.

Words that are unique both in a template and in a stretch of text anchor the alignment; the
longest sequence of anchors in the same order on both sides is kept, and the gaps between them
are aligned the same way. The part of the template's words that are aligned is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.llm.words import word_blocks

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "all-rights-reserved": "All rights reserved.",
}
"""Short notices by license."""

NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 license"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD license", "New BSD License"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0"],
}
"""Names that make a notice after "under the", whatever verb comes before."""

GNU = {"GPL": ("General", ("1", "2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def license_templates() -> list[tuple[str, str]]:
    """(license, text) of short notices in several wordings, usual file headers and full license texts.

    Every version of a license has its own notices, so that none is taken for another.
    """
    found = [*NOTICES.items(), *((name, f"under the {x}") for name, forms in NAMES.items() for x in forms)]
    for short, (kind, versions) in GNU.items():
        for v in versions:
            name = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
            title = f"GNU {kind} Public License"
            found += [(name, x) for x in (
                f"This work is licensed under the {title}, version {v}.", f"under the {title}, version {v}", f"under the {title} v{v}",
                f"under the GNU {short} version {v}", f"under the {short} v{v}", f"under the {short}-{v}.0",
                f"is free software: you can redistribute it and/or modify it under the terms of the {title} as published by "
                f"the Free Software Foundation, either version {v} of the License, or (at your option) any later version.",
            )]
    for short, title in CREATIVE_COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found += [(f"CC-{short}-{v}", x) for x in (f"Licensed under CC {short} {v}.", f"under CC {short} {v}", f"Creative Commons {title} {v}")]
    texts = {f.stem: f.read_text(encoding="utf-8") for f in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
    # The Affero license is the general one under another name, but for one section.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General Public", "GNU Affero General Public")
    return list(dict.fromkeys([*found, *texts.items()]))


def patience_align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned places of two sequences, rising on both sides."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = _longest_rising([(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place])
        if anchors:
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:], strict=False)]
            pairs += anchors
    return sorted(pairs)


def _longest_rising(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    ends: list[int] = []
    tops: list[int] = []
    before: list[int] = []
    for i, (_, y) in enumerate(points):
        k = bisect_left(ends, y)
        before.append(tops[k - 1] if k else -1)
        ends[k : k + 1], tops[k : k + 1] = [y], [i]
    chain, i = [], tops[-1] if tops else -1
    while i >= 0:
        chain.append(points[i])
        i = before[i]
    return chain[::-1]


def _scan(words: list[int], template: list[int], coverage: float) -> Iterator[tuple[float, int, int]]:
    """(coverage, first word, end) of each place where the text has enough of the template, from the left.

    The template word that is rarest in the text says where to look.
    """
    wants = Counter(template)
    least = int(np.ceil(coverage * len(template)))
    count = Counter(w for w in words if w in wants)
    if (count & wants).total() < least:
        return
    needed = len(template) - least + 1
    # A covered template misses fewer words than this, so one of its rarest so many is there.
    rare = sorted(range(len(template)), key=lambda i: count[template[i]])[:needed]
    wanted = {template[i]: i for i in rare if count[template[i]]}
    slack = len(template) // 2 + 1
    end = 0
    for at, word in enumerate(words):
        if at < end or word not in wanted:
            continue
        first = max(end, at - wanted[word] - slack)
        near = words[first : at - wanted[word] + len(template) + slack]
        if (Counter(near) & wants).total() < least:
            continue
        pairs = patience_align(near, template)
        share = len(pairs) / len(template)
        if share >= coverage and pairs[-1][0] - pairs[0][0] < 2 * len(template):
            yield share, first + pairs[0][0], first + pairs[-1][0] + 1
            end = first + pairs[-1][0] + 1


def find_licenses(
    docs: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text", coverage: float = 0.85
) -> DataFrame:
    """(doc_id, license, coverage, first_word, end_word) for each notice in a document.

    Words are taken without punctuation and in lower case (A-Z); ``end_word`` is exclusive. Where
    notices overlap, the one with the most aligned words wins, then the better covered, then the
    first by name. ``templates`` has a text for each license; without it, those of
    ``license_templates`` are looked for. Null and empty texts have none; repeated rows are reported as often as they come.
    """
    named = sorted(templates.items() if templates else license_templates())
    names = [name for name, _ in named]
    listed: list[np.ndarray] = []
    for block in word_blocks(pa.array([text for _, text in named]), lower=True, bare=True):
        listed += [block.hashes[a:b] for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True)]
    vocabulary = np.unique(np.concatenate(listed))
    member = np.stack([np.isin(vocabulary, t) for t in listed], axis=1).astype(np.float32)
    enough = np.array([np.ceil(coverage * len(t)) - (len(t) - len(np.unique(t))) for t in listed])
    least = np.array([np.ceil(coverage * len(t)) for t in listed])
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for block in word_blocks(batch.column(1), lower=True, bare=True):
                at = np.searchsorted(vocabulary, block.hashes)
                at[at == len(vocabulary)] = 0
                known = vocabulary[at] == block.hashes
                present = np.zeros((len(block), len(vocabulary)), dtype=np.float32)
                present[block.owners()[known], at[known]] = 1
                possible = (present @ member >= enough) & (np.diff(block.bounds)[:, None] >= least)
                for i in np.flatnonzero(possible.any(axis=1)).tolist():
                    words = block.hashes[block.bounds[i] : block.bounds[i + 1]].tolist()
                    found = [
                        (-round(share * len(listed[t])), -share, names[t], first, end)
                        for t in np.flatnonzero(possible[i]).tolist()
                        for share, first, end in _scan(words, listed[t].tolist(), coverage)
                    ]
                    taken: list[tuple[int, int]] = []
                    for _, share, name, first, end in sorted(found):
                        if all(end <= a or first >= b for a, b in taken):
                            taken.append((first, end))
                            rows.append((batch.column(0)[block.first + i].as_py(), name, -share, first, end))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
            kinds = [batch.schema.field(0).type, pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "license", "coverage", "first_word", "end_word"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col)).mapInArrow(
        run, f"doc_id {kind}, license string, coverage double, first_word bigint, end_word bigint"
    )
