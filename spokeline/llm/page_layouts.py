"""Labelled pages for training: real text set in the layouts that sites use.

Nobody marks pages by hand here.  A page is composed from words of the corpus,
so it is known for every block whether it belongs to the article.
"""

from __future__ import annotations

import random

#: Elements that hold an article.
ARTICLES = """
<article>|<main>|<main><article>|<div class="content">|<div id="content">|<div id="main">|<div class="post">|<div class="entry-content">
<div class="article-body">|<section class="story">|<div class="post-body">|<article class="post">|<div role="main">|<div class="text">|<body>
"""
#: Elements that hold what is no part of it.
EXTRAS = """
<nav>|<header>|<footer>|<aside>|<form>|<div class="menu">|<ul class="nav">|<div class="navbar">|<div class="breadcrumb">|<div id="header">|<div class="header">
<div class="footer">|<div id="footer">|<div class="sidebar">|<div id="sidebar">|<div class="widget">|<div class="ad">|<div class="ads">|<div class="advert">
<div class="advertisement">|<div class="banner">|<div class="sponsored">|<div class="promo">|<div class="cookie-notice">|<div class="notice">|<div class="alert">
<div class="consent">|<div class="popup">|<div class="comments">|<section id="comments">|<div class="comment">|<ol class="comment-list">|<div class="replies">
<div class="share">|<div class="social">|<div class="related">|<div class="newsletter">|<div class="subscribe">|<div class="pagination">|<div class="copyright">
<div class="login">|<div class="search">|<section class="comments">|<div class="disclaimer">
"""


def _choices(listing: str) -> list[str]:
    return [x for line in listing.split("\n") for x in line.split("|") if x]


def _closing(opening: str) -> str:
    return "".join(f"</{t.split()[0].rstrip('>')}>" for t in reversed(opening.split("<")[1:]))


def compose(words: list[str], pages: int, seed: int = 11) -> list[tuple[str, list[bool]]]:
    """``pages`` pages, each with one label per leaf block: whether it is the article's."""
    rng = random.Random(seed)
    articles, extras = _choices(ARTICLES), _choices(EXTRAS)

    def text(least: int, most: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(least, most))).replace("&", "&amp;").replace("<", "&lt;")

    def extra(labels: list[bool]) -> str:
        opening, kind = rng.choice(extras), rng.random()
        if kind < 0.35:
            items = [f'<li><a href="/">{text(1, 3)}</a></li>' for _ in range(rng.randint(2, 8))]
            inner = "<ul>" + "".join(items) + "</ul>"
        elif kind < 0.7:
            items, inner = [""], text(2, 25)
        else:
            items = [f"<p>{text(2, 40)}</p>" for _ in range(rng.randint(1, 4))]
            inner = "".join(items)
        labels.extend([False] * len(items))
        return opening + inner + _closing(opening)

    out = []
    for _ in range(pages):
        labels: list[bool] = []
        page = "<html><head><title>" + text(2, 8) + "</title></head><body>"
        page += "".join(extra(labels) for _ in range(rng.randint(0, 4)))
        opening = rng.choice(articles)
        opening = "" if opening == "<body>" else opening
        page += opening
        if rng.random() < 0.7:
            labels.append(True)
            page += f"<h1>{text(2, 10)}</h1>"
        for _ in range(rng.randint(1, 12)):
            labels.append(True)
            tag = rng.choice(["p", "p", "p", "p", "p", "h2", "blockquote", "li", "div"])
            page += f"<{tag}>{text(1, 90)}</{tag}>"
            if rng.random() < 0.08:
                page += extra(labels)
        page += _closing(opening) + "".join(extra(labels) for _ in range(rng.randint(0, 4))) + "</body></html>"
        out.append((page, labels))
    return out
