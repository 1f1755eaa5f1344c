"""Tests for main-text extraction with misleading classes and IDs, and with learned weights. All pages are synthetic."""

import random

import pyarrow as pa
import pytest

from cardwright.llm import main_text
from tests.llm.samples import prose

TITLE = prose(1, 5)
FIRST = prose(2, 60)
SECOND = prose(3, 30)
CHINESE_PARAGRAPHS = ["山川草木" * 75, "春夏秋冬" * 75, "东南西北" * 75]
TEXT = f"<p>{FIRST}</p><p>{SECOND}</p>"
PLAIN = [TITLE, FIRST, SECOND]
LINKS = "".join(f'<li><a href="/{i}">{prose(i, 3)}</a></li>' for i in range(6))
COMMENTS = "".join(
    f'<li class="comment"><article><p>{prose(n, 120)}</p></article></li>'
    for n in range(10, 14)
)
LEADING_BOILERPLATE = f'<header><h1>Site</h1><nav>{LINKS}</nav></header><div class="cookie-banner"><p>{prose(4, 45)}</p></div>'
TRAILING_BOILERPLATE = (
    f'<div id="reader-comments"><h2>Reader comments</h2><ol>{COMMENTS}</ol></div>'
    f'<div class="sidebar"><div class="widget Text">{prose(5, 80)}</div></div><footer>{prose(6, 20)}</footer>'
)
INLINE_BOILERPLATE = (
    f'<div class="ad-slot"><p>{prose(7, 50)}</p></div><div class="share-box"><p>Share this</p></div>'
    f'<section id="related-posts"><h2>Related posts</h2><ul>{LINKS}</ul></section>'
)


def make_elementor_widget(widget_type, content):
    container = f'<div class="elementor-widget-container">{content}</div>'
    return f'<div class="elementor-widget elementor-widget-{widget_type}">{container}</div>'


def section(section_id, heading=""):
    return f'<h1>{TITLE}</h1><p>{FIRST}</p>{INLINE_BOILERPLATE}<section id="{section_id}">{heading}<p>{SECOND}</p></section>'


CASES = {
    "page builder": (
        f'<article><h1>{TITLE}</h1><div class="elementor-widget-container">{TEXT}</div></article>',
        PLAIN,
    ),
    "a widget per block": (
        f"<main>{make_elementor_widget('heading', f'<h2>{TITLE}</h2>')}{make_elementor_widget('text', FIRST)}{make_elementor_widget('share', LINKS)}"
        f"{make_elementor_widget('heading', '<h3>Next</h3>')}{make_elementor_widget('text', SECOND)}</main>",
        [TITLE, FIRST, "Next", SECOND],
    ),
    "open for comments": (
        f'<article class="post comments-open"><h2>{TITLE}</h2>{TEXT}</article>',
        PLAIN,
    ),
    "blog widget": (
        f'<div class="widget Blog"><h3>{TITLE}</h3><div class="post-body">{TEXT}</div></div>',
        PLAIN,
    ),
    "form around the page": (
        f'<form id="all"><div><h2>{TITLE}</h2>{TEXT}</div></form>',
        PLAIN,
    ),
    "entry header": (
        f'<div><header class="entry-header"><h1>{TITLE}</h1></header><div class="entry-content">{TEXT}</div></div>',
        PLAIN,
    ),
    "section header": (
        f"<article>{section('more', '<header><h2>More</h2></header>')}</article>",
        [TITLE, FIRST, "More", SECOND],
    ),
    "named after its heading": (
        f"<article>{section('cookie-recipes', '<h2>Cookie recipes</h2>')}</article>",
        [TITLE, FIRST, "Cookie recipes", SECOND],
    ),
    "generated names": (
        f'<article><h1>{TITLE}</h1><p id="3ad1">{FIRST}</p><p class="ac ad ae css-ad9132">{SECOND}</p></article>',
        PLAIN,
    ),
    "table head": (
        f'<article><h1>{TITLE}</h1>{TEXT}<table><tr class="header"><th>kind<th>size<tr><td>a<td>1</table></article>',
        [*PLAIN, "kind", "size", "a", "1"],
    ),
    "long small print": (
        f"<article><h1>{TITLE}</h1>{TEXT}</article><div><p>{prose(8, 3000)}</p></div>",
        PLAIN,
    ),
    "a box per paragraph": (
        f"<div><h1>{TITLE}</h1>{f'<div>{SECOND}</div>' * 12}</div><div><p>{prose(8, 90)}</p></div>",
        [TITLE, *[SECOND] * 12],
    ),
    "names of the layout": (
        f'<div class="sidebar-right nav-open"><div class="ad-free"><h1><a href="/">{TITLE}</a></h1>{TEXT}</div></div>',
        PLAIN,
    ),
    "named after its topic": (
        f"<main>{section('navigation', '<h2><span id=ads>Navigation</span></h2>')}</main>",
        [TITLE, FIRST, "Navigation", SECOND],
    ),
    "marked teasers": (
        f"<div><h1>{TITLE}</h1><div><div>{FIRST}</div></div><div><div>{SECOND}</div></div></div>"
        + f"<article><h2><a>{TITLE}</a></h2><p>{prose(9, 40)}</p></article>" * 3,
        PLAIN,
    ),
    "widgets without a mark": (
        "".join(
            make_elementor_widget("text", block)
            for block in (
                f"<h2>{TITLE}</h2>",
                f"<p>{FIRST}",
                "<p>brief",
                f"<p>{SECOND}",
            )
        ),
        [TITLE, FIRST, "brief", SECOND],
    ),
    "code": (
        f'<article><h1>{TITLE}</h1>{TEXT}<pre><code>x <span class="hljs-comment"># one</span></code></pre></article>',
        [*PLAIN, "x # one"],
    ),
    **{
        f"{section_id} in {tag}": (f"<{tag}>{section(section_id)}</{tag}>", PLAIN)
        for section_id in ("related-work", "social-history", "market-share")
        for tag in ("article", "div")
    },
    **{
        f"no spaces in {tag}": (
            f"<{tag}><h1>标题</h1>{''.join(f'<div>{text}</div>' for text in CHINESE_PARAGRAPHS)}</{tag}>",
            ["标题", *CHINESE_PARAGRAPHS],
        )
        for tag in ("article", "div")
    },
}

# Per-site CSS class names not covered by the priors: (article, inline ad, sidebar, comments).
SITE_CLASS_NAMES = [
    ("beitrag", "werbung", "seitenleiste", "leserbriefe"),
    ("nota", "anuncio", "lateral", "opiniones"),
    ("txt", "dfp", "rail", "talkback"),
    ("billet", "pub", "colonne", "avis"),
]


def site_page(seed):
    rng, (article_class, ad_class, sidebar_class, comments_class) = (
        random.Random(seed),
        SITE_CLASS_NAMES[seed % len(SITE_CLASS_NAMES)],
    )
    title, *paragraphs = [
        prose(seed, 6),
        *(prose((seed, n), rng.randint(20, 70)) for n in range(rng.randint(2, 5))),
    ]

    def make_div(class_name):
        return f'<div class="{class_name}"><p>{prose((seed, class_name), rng.randint(10, 90))}</p></div>'

    blocks = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
    blocks.insert(rng.randint(1, len(blocks)), make_div(ad_class))
    tag, heading_tag = (
        ("article", "h1") if seed % 3 == 0 else ("div", rng.choice(["h1", "h2"]))
    )
    parts = [
        f'<{tag} class="{article_class}"><{heading_tag}>{title}</{heading_tag}>{"".join(blocks)}</{tag}>{make_div(comments_class)}',
        make_div(sidebar_class),
    ]
    return f"<ul>{LINKS}</ul>{''.join(rng.sample(parts, 2))}", "\n".join(
        [title, *paragraphs]
    )


@pytest.fixture(scope="module", params=["priors", "own marks", "several sites"])
def weights(request, spark, sample_dir):
    if request.param == "priors":
        return main_text.Weights()
    if request.param == "own marks":
        return main_text.fit_weights(
            main_text.label_by_markup(spark.read.parquet(f"{sample_dir}/pages.parquet"))
        )
    return request.getfixturevalue("site_weights")


@pytest.fixture(scope="module")
def site_weights(spark):
    labelled = pa.table(list(zip(*map(site_page, range(80)))), ["html", "main_text"])
    return main_text.fit_weights(spark.createDataFrame(labelled))


@pytest.mark.parametrize("case", CASES)
def test_keeps_main_text_and_removes_boilerplate_despite_misleading_markup(
    weights, case
):
    body, expected = CASES[case]
    for page in (body, LEADING_BOILERPLATE + body + TRAILING_BOILERPLATE):
        assert main_text.extract_page_text(page, weights).split("\n") == expected


def test_learned_weights_outperform_priors_on_held_out_pages(site_weights):
    def compute_accuracy(weights):
        held_out = map(site_page, range(100, 300))
        return (
            sum(
                main_text.extract_page_text(page, weights) == text
                for page, text in held_out
            )
            / 200
        )

    assert (
        compute_accuracy(main_text.Weights()) < 0.1
        and compute_accuracy(site_weights) >= 0.97
    )
