"""Invented web pages with known main text, to train and test the block labeller."""

from __future__ import annotations

import random

# Words that menus, notices, adverts and forms use; all other words are made of syllables.
NOTICE_WORDS = """accept cookies privacy policy subscribe newsletter sign up log in account search menu home about contact
share tweet follow us related posts read more advertisement sponsored copyright rights reserved terms reply comments posted
by tags category next previous page close settings help download app offer free shop cart""".split()
SYLLABLES = "an be co de en fi ga he in jo ka le mo ne or pa qui re sa te un ve wa xi ya zu th er ion ou st".split()

MAIN = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div id="main-content">', '<div class="post-body">',
        '<div class="entry-content">', '<section class="story">', '<div class="article-text">', '<div id="content"><div class="text">',
        '<article class="post">', '<div class="page"><article>', '<td class="body">', '<div class="wrapper"><main><div>']
ASIDE = ["<aside>", '<div class="sidebar">', '<div id="sidebar">', '<aside class="widget">', '<div class="related">', '<section class="more-posts">']
ADVERT = ['<div class="ad">', '<div class="advert">', '<div class="ads banner">', '<div class="sponsored">', '<div id="promo">',
          '<aside class="advertisement">', '<section class="sponsor">']
NOTICE = ['<div class="cookie-notice">', '<div id="consent">', '<div class="notice">', '<div class="alert banner">', '<div role="alert">',
          '<section class="newsletter">', '<div class="popup">']
COMMENTS = ['<section class="comments">', '<div id="comments">', '<div class="comment-list">', '<div class="discussion replies">',
            '<ol class="commentlist">', '<section id="responses">']
HEADER = ["<header>", '<div class="header">', '<div id="masthead">', '<header class="site-header">']
FOOTER = ["<footer>", '<div class="footer">', '<div id="footer">', '<footer class="site-footer">']
MENU = ["<nav><ul>", '<ul class="menu">', '<div class="navbar"><ul>', '<nav class="breadcrumbs"><ol>', '<div id="nav"><ul>', "<nav>"]


def _closed(opening: str) -> str:
    tags = [t.split(" ")[0].strip("<>") for t in opening.replace("><", "> <").split(" ") if t.startswith("<")]
    return "".join(f"</{t}>" for t in reversed(tags))


def layout(chance: random.Random) -> tuple[str, list[str]]:
    """A page and the blocks of its main text."""
    main: list[str] = []

    def words(n: int, notice: float = 0.0) -> str:
        out = [chance.choice(NOTICE_WORDS) if chance.random() < notice else
               "".join(chance.choice(SYLLABLES) for _ in range(chance.randint(1, 4))) for _ in range(n)]
        if notice == 0 and chance.random() < 0.08:  # tables, shouting and endless repeats are text too
            sign = chance.choice([" |", "!!", "***", ""])
            out = [w.upper() + sign for w in (out if sign else out[:1] * n)]
        text = " ".join(w + (chance.choice([".", ","]) if chance.random() < 0.12 else "") for w in out)
        return text[0].upper() + text[1:] + chance.choice([".", ".", ""])

    def kept(text: str) -> str:
        main.append(text)
        return text

    def within(opening: str, *parts: str) -> str:
        return opening + "".join(parts) + _closed(opening)

    def links(n: int) -> str:
        item = chance.choice(["<li><a href='/{0}'>{1}</a></li>", "<li><a href='/{0}'>{1}</a>", "<div><a href='/{0}'>{1}</a></div>"])
        return "".join(item.format(i, words(chance.randint(1, 4), 0.3)) for i in range(n))

    def paragraph() -> str:
        text = kept(words(chance.choice([1, 2, 5, 20, 40, 90])))
        return chance.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}</b></p>", "<p><b>{}<br></p>", "<div>{}</div>"]).format(text)

    def piece() -> str:
        kind = chance.random()
        if kind < 0.75:
            return paragraph()
        if kind < 0.85:
            return f"<h2>{kept(words(3))}</h2>"
        if kind < 0.92:
            return "<ul>" + "".join(f"<li>{kept(words(chance.randint(2, 12)))}</li>" for _ in range(3)) + "</ul>"
        if kind < 0.95:
            return within(chance.choice(ADVERT), words(chance.randint(2, 25), 0.2))  # in the midst of the text
        return f"<blockquote>{kept(words(15))}</blockquote>"

    often = lambda share, make: make() if chance.random() < share else ""
    comment = lambda: f'<div class="comment"><p>{words(chance.choice([3, 15, 40]), 0.05)}</p></div>'
    form = lambda: f"<form><label>{words(2, 0.7)}</label><input name=q><button>{words(1, 0.9)}</button><p>{words(6, 0.5)}</p></form>"
    advert = lambda: within(chance.choice(ADVERT), words(chance.choice([2, 8, 25]), chance.choice([0, 0, 0.4])))
    notice = lambda: within(chance.choice(NOTICE), f"<p>{words(12, 0.4)}</p>", often(0.5, lambda: f"<button>{words(1, 1)}</button>"))
    aside = lambda: within(chance.choice(ASIDE), f"<h3>{words(2, 0.6)}</h3>", links(4), often(0.5, lambda: f"<p>{words(20)}</p>"))
    title = words(6)
    head = f"<head><title>{title}</title><style>p{{}}</style></head>"
    top = often(0.5, lambda: within(chance.choice(HEADER), f"<div>{words(3, 0.3)}</div>")) + often(0.8, lambda: within(
        chance.choice(MENU), links(chance.randint(3, 8)))) + often(0.3, notice) + often(0.5, advert) + often(0.2, aside)
    heading = often(0.8, lambda: f"<h1>{kept(title)}</h1>") + often(0.2, lambda: f'<div class="share">{links(3)}</div>')
    body = within(chance.choice(MAIN), heading, "".join(piece() for _ in range(chance.choice([1, 3, 8, 15]))))
    tail = often(0.3, advert) + often(0.3, aside) + often(0.4, lambda: within(chance.choice(COMMENTS), f"<h3>{words(2, 0.8)}</h3>", *(
        comment() for _ in range(chance.randint(1, 6))), often(0.5, form))) + often(0.2, form) + often(0.2, notice)
    foot = often(0.9, lambda: within(chance.choice(FOOTER), f"&copy; {words(chance.choice([3, 12]), 0.3)}", often(0.3, lambda: links(4))))
    return f"<!DOCTYPE html><html>{head}<body>{top}{body}{tail}{foot}" + often(0.9, lambda: "</body></html>"), main
