"""Small web pages with their main content marked, to train the extractor.

The pages are made up for training and show how sites commonly mark up articles and everything
around them. `data-main="1"` marks an element with its inside as main content, `data-main="0"` as
something else; the attribute is not visible to the model.
"""

_TEXT = (
    "The river rose slowly during the night, and by morning the lower fields were under water.",
    "Nobody in the village could remember a spring like this one. They moved the animals first.",
    "Later, when the rain had stopped, people began to count what was left of their stores.",
    "A short note.",
    "rain | wind | snow | hail",
    "It took three weeks before the road was open again, and the first carts came with grain.",
)

_AROUND = (
    '<nav data-main="0"><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul></nav>',
    '<div class="menu" data-main="0"><ul><li><a href="/a">Sports</a></li><li><a href="/b">Weather</a></li></ul></div>',
    '<header data-main="0"><div class="logo"><a href="/">The Daily Page</a></div><p>News from the valley since 1920.</p></header>',
    '<div id="header" data-main="0"><h2>The Daily Page</h2></div>',
    '<div class="cookie-notice" data-main="0"><p>We use cookies to improve this site. By staying you accept them.</p><button>Accept</button></div>',
    '<div class="notice" role="alert" data-main="0">This site moves to a new address next week. Please update your links.</div>',
)
_INSIDE = (
    '<div class="ad" data-main="0">Buy new boots today. They are warm, they are dry, and they last for years.</div>',
    '<div class="advert banner" data-main="0"><p>Cheap flights to the sea, every day of the week.</p></div>',
    '<aside data-main="0"><h3>Read more</h3><p>Ten gardens that you should see before the summer ends.</p></aside>',
    '<div class="share social" data-main="0"><a href="/s">Share this</a> <a href="/t">Send to a friend</a></div>',
    '<form action="/subscribe" data-main="0"><label>Your address</label><p>Get our letter every Friday.</p></form>',
    '<div class="related" data-main="0"><ul><li><a href="/x">Storm in the hills</a></li><li><a href="/y">A dry winter</a></li></ul></div>',
)
_BELOW = (
    '<section class="comments" data-main="0"><h3>Comments</h3><div class="comment"><p>I was there, and it was much worse than you write.</p></div></section>',
    '<div id="comments" data-main="0"><p>Thank you for this story, it reminds me of my childhood.</p></div>',
    '<div class="sidebar" data-main="0"><h4>Popular</h4><p>What the mayor said about the bridge yesterday.</p></div>',
    '<footer data-main="0">Copyright The Daily Page. All rights reserved, in every country.</footer>',
    '<div class="footer" data-main="0"><p>Write to us at any time. We answer every letter.</p></div>',
    '<dialog data-main="0"><p>Sign in to read this story to the end.</p></dialog>',
)
_FRAMES = (
    ('<article data-main="1"><h1>{0}</h1>', "</article>"),
    ('<main data-main="1"><h1>{0}</h1>', "</main>"),
    ('<div class="article-content" data-main="1"><h2>{0}</h2>', "</div>"),
    ('<div class="post" data-main="1"><h1>{0}</h1>', "</div>"),
    ('<div id="content"><div class="entry" data-main="1">', "</div></div>"),
    ('<div class="story" data-main="1"><h1>{0}</h1>', "</div>"),
    ('<section data-main="1"><h1>{0}</h1>', "</section>"),
)
_BODIES = (
    "<p>{1}</p><p>{2}</p>%s<p>{3}</p>",
    "<p>{1}</p>%s<blockquote>{2}</blockquote><p>{4}</p><p>{3}</p>",
    "<p>{4}</p>%s<ul><li>{1}</li><li>{3}</li></ul>",
    "<h2>{3}</h2><p>{2} <a href='/r'>the river</a></p>%s<table><tr><td>{1}</td><td>{4}</td></tr></table>",
    "{3}%s",
    "<p>{3}</p>%s",
    "<p><b>{4}<br></p>%s",
    "<p>{3}",
    "<div>{1}</div>%s<div>{2}</div><pre>{4}</pre>",
    "<p>{1}</p><p>{2}</p>%s<h2>{3}</h2><ul><li><a href='/q'>{5}</a></li><li><a href='/r'>{3}</a></li></ul>",
    "<p>{2}</p>%s<p><a href='/q'>{3}</a></p><ol><li><a href='/q'>{1}</a></li></ol>",
)


def labelled_pages() -> list[str]:
    """Every frame with several kinds of surroundings and bodies."""
    pages = []
    for i in range(168):
        before, after = _FRAMES[i % len(_FRAMES)]
        texts = [_TEXT[(i + k) % len(_TEXT)] for k in range(len(_TEXT))]
        body = _BODIES[i // 2 % len(_BODIES)].replace("%s", _INSIDE[i // 2 % len(_INSIDE)] if i % 3 else "")
        around = _AROUND[i % len(_AROUND)] + _AROUND[(i // 6 + 1) % len(_AROUND)] + _INSIDE[i // 5 % len(_INSIDE)]
        below = _BELOW[i % len(_BELOW)] + _BELOW[(i // 6 + 3) % len(_BELOW)]
        pages.append(f"<html><head><title>x</title></head><body>{around}{(before + body + after).format(*texts)}{below}</body></html>")
    for before, after in _FRAMES[:-1]:  # the article alone, without a headline
        pages += [f"{before.split('<h')[0]}<p>{text}</p>{after}{below}" for text in (*_TEXT[2:5], "One line.") for below in ("", _BELOW[0], _BELOW[3])]
    return pages
