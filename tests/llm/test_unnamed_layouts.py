"""Test main text extraction on synthetic pages with no semantic markup for the article or the boilerplate."""

import pytest

from cardwright.llm import main_text
from tests.llm.samples import prose

TITLE = prose(1, 6)
FIRST = prose(2, 90)
SECOND = prose(3, 4)
THIRD = prose(4, 50)
MENU = "".join(f'<a href="/{i}">{prose(i, 2)}</a> ' for i in range(6))
NOTICE = f"<p>{prose(5, 25)}</p>"
SIDEBAR = f"<h3>{prose(6, 2)}</h3><p>{prose(7, 40)}</p>"
COMMENTS = "".join(
    f"<div><b>{prose(seed, 1)}</b><p>{prose(seed, 45)}</p></div>"
    for seed in range(10, 16)
)
HEADING = f"<h1>{TITLE}</h1>"
OPENING = f"<p>{FIRST}</p><p>{SECOND}</p>"
ENDING = f"<p>{THIRD}</p>"

LAYOUTS = {
    "boxes": f"<div>{HEADING}{OPENING}{ENDING}</div><div>{COMMENTS}</div><div>{SIDEBAR}</div>",
    "table": f"<table><tr><td>{SIDEBAR}<td>{HEADING}{OPENING}{ENDING}<td>{COMMENTS}</table>",
    "title above the body": f"<div><div>{HEADING}</div><div>{OPENING}{ENDING}</div></div><div>{SIDEBAR}</div>",
    "cut in two": f'<div><div class="x">{HEADING}{OPENING}</div><div class="x">{ENDING}</div></div>{COMMENTS}',
}


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return main_text.fit_weights(
        main_text.label_by_markup(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_excludes_boilerplate_without_semantic_markup(weights, layout):
    page = f"<html><body><div>{MENU}</div><div>{NOTICE}</div>{LAYOUTS[layout]}<div>{NOTICE}</div></body></html>"
    assert main_text.extract_page_text(page, weights).split("\n") == [
        TITLE,
        FIRST,
        SECOND,
        THIRD,
    ]
