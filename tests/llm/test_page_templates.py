"""Template removal against a count written out in Python; all pages are made up."""

import random
from collections import defaultdict

from dockwatch.llm.pages import TEMPLATE_PAGES, main_texts


def made_up_page(draw):
    """Source of a page and its blocks, each with the sources of the elements around it."""
    def leaf():
        text, tag = f"Text {int(draw.paretovariate(0.6))}", draw.choice(["p", "div"])
        source = f"<{tag}>{text}</{tag}>"
        return source, [(text, [source])]

    def box(tag, parts):
        source = f"<{tag}>{''.join(part for part, _ in parts)}</{tag}>"
        return source, [(text, [*around, source]) for _, blocks in parts for text, around in blocks]

    parts = [leaf() if draw.random() < 0.6 else box("section", [leaf() for _ in range(draw.randint(1, 2))]) for _ in range(draw.randint(0, 6))]
    return box("html", [box("body", parts)])


def test_templates_equal_a_written_out_count(spark):
    draw = random.Random(5)
    pages = [(k, draw.choice(["a.org", "b.org", "a.org", None]), *made_up_page(draw)) for k in range(150)]
    pages += [(len(pages) + k, *pages[7][1:]) for k in range(TEMPLATE_PAGES + 1)]  # copies of one page are no template
    seen = defaultdict(set)
    for _, host, _, blocks in pages:
        for _, around in blocks:
            for element in around:
                seen[host, element].add(tuple(text for text, _ in blocks))
    expected = {number: "\n\n".join(text for text, around in blocks if all(len(seen[host, element]) < TEMPLATE_PAGES for element in around))
                for number, host, _, blocks in pages}
    assert any(len(found) == TEMPLATE_PAGES for found in seen.values()) and any(len(found) == TEMPLATE_PAGES - 1 for found in seen.values())
    rows = [(number, host and f"https://{host}/{number}", source) for number, host, source, _ in pages]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == expected
    assert all(row.n_chars == len(row.text) for row in found)
