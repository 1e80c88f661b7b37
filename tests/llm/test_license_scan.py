import random
import time

import numpy as np
import pytest

from flowyard.llm.license_scan import TEMPLATES, Templates, align, band, scan_licenses
from tests.llm.rows import ODD_TEXTS, documents, invented_texts


@pytest.mark.parametrize("change", [lambda t: t, str.upper, lambda t: t.replace(",", " ").replace(" ", "\n"),
                                    lambda t: " ".join(w for i, w in enumerate(t.split()) if i % 9 != 7)])
def test_every_notice_is_found_where_it_stands(spark, change):
    notices = [change(t) for _, t in TEMPLATES]
    texts = [f"{a}\n{n}. {a}" for a, n in zip(invented_texts(len(notices)), notices)]
    rows = [r for r in scan_licenses(documents(spark, texts)).collect() if r.template == r.doc_id]
    assert sorted(r.doc_id for r in rows) == list(range(len(TEMPLATES)))
    for r in rows:
        assert r.license == TEMPLATES[r.doc_id][0] and r.coverage >= 0.8
        assert texts[r.doc_id][r.start:r.end] == notices[r.doc_id].rstrip(".")


def test_near_relatives_and_whole_texts_get_their_own_name(spark):
    whole = {name: max((t for n, t in TEMPLATES if n == name), key=len) for name in ("Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC")}
    lines = {"GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
             "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
             "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3", "CC-BY-3.0": "Licensed under CC BY 3.0"}
    names, texts = zip(*(whole | lines).items())
    rows = scan_licenses(documents(spark, [f"Notice: {t}" for t in texts])).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == list(enumerate(names))
    assert all(r.end - r.start > 0.9 * len(texts[r.doc_id]) for r in rows if r.license in whole)


def test_clean_and_odd_texts_have_none_and_repeats_count(spark):
    line = TEMPLATES[0][1]
    texts = ODD_TEXTS + invented_texts(30) + [f"{line}. " * 5, "the license of the version under the terms", "İ " + line]
    rows = scan_licenses(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows) == [40] * 5 + [42]
    assert len({r.start for r in rows if r.doc_id == 40}) == 5
    assert scan_licenses(documents(spark, [])).count() == 0


def _plain_alignment(text, at, template):
    """Agreeing words of the best alignment within the band, counted cell by cell."""
    shift, best = band(template), {}
    for j, word in enumerate(template):
        for i in range(at + j - shift, at + j + shift + 1):
            hit = best.get((j - 1, i - 1), 0) + 1 if 0 <= i < len(text) and text[i] == word else 0
            best[j, i] = max(hit, best.get((j - 1, i), 0), best.get((j, i - 1), 0))
    return max(best.values())


def test_alignments_match_a_plain_table():
    rng = random.Random(6)
    for _ in range(200):
        text, template = ([rng.randint(1, 6) for _ in range(rng.randint(1, n))] for n in (40, 25))
        at = rng.randint(-3, len(text))
        n, first, last = align(np.array(text), at, np.array(template))
        assert n == _plain_alignment(text, at, template)
        if n:
            assert text[first] in template and text[last] in template and last - first + 1 >= n


def test_a_rearranged_license_takes_no_longer():
    words = max((t for _, t in TEMPLATES), key=len).split()
    cut, index = len(words) * 3 // 10, Templates(TEMPLATES)
    start = time.process_time()
    index.matches(" ".join(words[cut:] + words[:cut]) + " the license of the software " * 2000, 0.8)
    assert time.process_time() - start < 3
