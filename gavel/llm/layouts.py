"""Labelled web pages for training the content extraction, composed from common page parts.

The parts are invented for training. Every page takes one article and some of the parts
around it; the attribute ``data-main`` tells content ("1") from the rest.
"""

from __future__ import annotations

WORDS = "river stone market evening letter window garden music winter road paper harbour station copper field signal".split()

#: Where the article stands; {} takes its title and paragraphs.
ARTICLES = (
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>',
    '<div id="main-content">{}</div>', '<div class="post">{}</div>', '<div class="article-body">{}</div>',
    '<section class="story">{}</section>', '<div class="entry-content">{}</div>', '<div id="page"><div class="text">{}</div></div>')

#: What stands before the article, after it, and inside it without being part of it. {} takes short texts or links.
BEFORE = (
    "<nav><ul>{links}</ul></nav>", '<div class="menu"><ul>{links}</ul></div>', '<header><div class="logo">{short}</div></header>',
    '<header class="site-header"><p>{short}</p></header>', '<div class="ad">{short}</div>', '<div class="advert banner">{long}</div>',
    '<div class="cookie-notice"><p>{long}</p></div>', '<div id="consent" role="dialog"><p>{long}</p></div>',
    '<div class="breadcrumb"><ul>{links}</ul></div>', '<div class="notice"><p>{long}</p></div>', '<form class="search"><p>{short}</p></form>')
AFTER = (
    "<footer><p>{short}</p></footer>", "<footer>{long}</footer>", '<div class="footer"><p>{short}</p></div>', "<aside><p>{long}</p></aside>",
    '<div class="sidebar"><ul>{links}</ul><p>{long}</p></div>', '<div class="comments"><h3>{short}</h3><p>{long}</p><p>{long}</p></div>',
    '<section id="comments"><ol><li>{long}</li><li>{long}</li></ol></section>', '<div class="related"><ul>{links}</ul></div>',
    '<form action="/join" class="newsletter"><p>{long}</p></form>', '<div class="ads sponsored"><p>{long}</p></div>', "<form><p>{long}</p></form>")
INSIDE = (
    "", '<div class="ad"><p>{long}</p></div>', '<div class="share social"><ul>{links}</ul></div>', "<aside><p>{long}</p></aside>",
    '<div class="comment"><p>{long}</p></div>', "", '<div class="promo"><p>{short}</p></div>', "<footer><p>{short}</p></footer>", "",
    "<form><p>{short}</p></form>", "<nav><ul>{links}</ul></nav>")
BODIES = (
    "<h1>{short}</h1><p>{long}</p><p>{long}</p><p>{short}</p>", "<h1>{short}</h1><p>{short}</p>", "<h2>{short}</h2>{long}<p>{long}</p>",
    "<header><h1>{short}</h1></header><p>{long}</p><ul><li>{short}</li><li>{long}</li></ul>", "<p>{long}</p><blockquote><p>{long}</p></blockquote>",
    "<h1>{short}</h1><div>{long}</div><table><tr><td>{short}</td><td>{short}</td></tr></table>", "<p>{short}</p>")


def _filled(part: str, seed: int) -> str:
    def text(n: int, at: int) -> str:
        return " ".join(WORDS[(seed + at + i * (at + 3)) % len(WORDS)] for i in range(n)).capitalize() + "."
    links = "".join(f'<li><a href="/{i}">{text(1 + i % 2, i)}</a></li>' for i in range(3 + seed % 4))
    return part.format(links=links, short=text(3 + seed % 3, 1), long=text(14 + seed % 9, 2))


def labelled_pages(count: int = 110) -> list[str]:
    """Pages that between them show every part in several surroundings."""
    pages = []
    for n in range(count):
        before = "".join(_filled(BEFORE[(n * k + k) % len(BEFORE)], n + k) for k in range(1, 2 + n % 3))
        after = "".join(_filled(AFTER[(n * k + k) % len(AFTER)], n + k) for k in range(1, 2 + n % 3))
        inside = _filled(INSIDE[n % len(INSIDE)], n).replace(">", ' data-main="0">', 1)
        article = ARTICLES[n % len(ARTICLES)].format(_filled(BODIES[n % len(BODIES)], n) + inside)
        first = article.index(">")
        pages.append(f'<html><body>{before}{article[:first]} data-main="1"{article[first:]}{after}</body></html>')
    return pages
