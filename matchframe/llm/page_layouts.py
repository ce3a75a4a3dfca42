"""Synthetic labelled pages in common layouts, added to every content model's training data.

Crawled pages can only be labelled automatically when they have semantic markup. These placeholder
pages also cover the same page sections with class names only, or with no informative markup at all.
"""

import random
from collections.abc import Callable

from matchframe.llm.dom import HINT_WORDS

_STYLES = ("semantic", "named", "bare")
_SEMANTIC_TAGS = {
    "content": "article",
    "header": "header",
    "menu": "nav",
    "side": "aside",
    "footer": "footer",
}


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, list[str]]]:
    """Generate ``count`` pages as (html, article text blocks) tuples."""
    return [
        _PageGenerator(random.Random(f"{seed}/{index}")).page()
        for index in range(count)
    ]


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._style = rng.choice(_STYLES)
        self._is_mixed = rng.random() < 0.5
        self._has_article_element = False
        self._content: list[str] = []

    def page(self) -> tuple[str, list[str]]:
        sample_parts = self._some
        choose = self._chance.choice
        main_column = sample_parts(self._menu, self._advert) + self._article()
        main_column += sample_parts(
            self._sidebar, self._comments, self._form, self._advert
        )
        columns = [self._wrapped(main_column), sample_parts(self._sidebar)]
        self._chance.shuffle(columns)
        body = sample_parts(self._notice, self._header, self._menu) + self._wrapped(
            "".join(columns)
        )
        body += sample_parts(self._footer, self._notice)
        template = choose(
            ["{}"] * 12 + ["<form>{}</form>", "<table><tr><td>{}</td></tr></table>"]
        )
        if self._chance.random() < 0.08:
            self._content.clear()
            template = "{}"
            body = choose([self._prose, self._own_text])()
        return f"<html><body>{template.format(body)}</body></html>", self._content

    def _article(self) -> str:
        """Render the article. On a mixed page, its markup style is chosen independently."""
        page_style = self._style
        if self._is_mixed:
            self._style = self._chance.choice(_STYLES)
        if self._chance.random() < 0.1:
            article = self._headline() + self._prose()
        elif self._style == "bare":
            article = self._part(
                "content", self._headline() + self._wrapped(self._prose())
            )
        else:
            article = self._part("content", self._interrupted_prose())
        self._style, self._has_article_element = page_style, article.startswith(
            "<article>"
        )
        return article

    def _headline(self) -> str:
        tag = self._chance.choice(["h1", "h1", "h1", "h1", "h2", None])
        return f"<{tag}>{self._own_text(10)}</{tag}>" if tag else ""

    def _interrupted_prose(self) -> str:
        choose = self._chance.choice
        section_template = choose(["{}", "{}", "<div>{}</div>"])
        intro_template = choose(
            [
                "{}" + section_template,
                section_template.format("{}{}"),
                "<header>{}</header>" + section_template,
            ]
        )
        body = intro_template.format(self._headline(), self._prose())
        boilerplate_renderers = [
            self._advert,
            self._sidebar,
            self._form,
            self._notice,
            self._menu,
        ]
        for _ in range(choose([0, 0, 1, 1, 3])):
            body += choose(boilerplate_renderers)() + self._some(
                lambda: section_template.format(self._prose())
            )
        return self._wrapped(body) + self._some(
            lambda: self._some(self._comments, self._footer)
        )

    def _prose(self) -> str:
        templates = [
            "<h2>{}</h2>",
            "<ul><li>{}</li><li>{}</li></ul>",
            "<blockquote>{}</blockquote>",
        ]
        templates += ["<table><tr><td>{}</td><td>{}</td></tr></table>", "<p>{}</p>"]
        paragraph_template = self._chance.choice(["<p>{}</p>"] * 5 + ["<div>{}</div>"])
        blocks = []
        for _ in range(self._chance.choice([1, 1, 2, 3, 5, 8])):
            text = self._own_text(self._chance.choice([15, 60, 120]))
            link_text = text[: len(text) // 5] if self._chance.random() < 0.2 else ""
            blocks.append(
                paragraph_template.format(
                    f'<a href="/">{link_text}</a>{text[len(link_text):]}'
                )
            )
            if self._chance.random() < 0.25:
                template = self._chance.choice(templates)
                blocks.append(
                    template.format(
                        *[self._own_text(8) for _ in range(template.count("{}"))]
                    )
                )
        return "".join(blocks)

    def _header(self) -> str:
        templates = ["{}", "<p>{}</p>", "<h1>{}</h1>", '<h1><a href="/">{}</a></h1>']
        site_name = self._chance.choice(templates).format(self._text(5))
        return self._part("header", site_name + self._some(self._menu))

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _sidebar(self) -> str:
        teaser = self._some(lambda: f"<p>{self._text(40)}</p>")
        links = (
            self._links(8)
            if self._style == "bare"
            else self._some(lambda: self._links(8))
        )
        return self._part("side", f"<h3>{self._text(3)}</h3>{teaser}{links}")

    def _footer(self) -> str:
        line = self._some(lambda: "© ") + self._text(self._chance.choice([5, 20]))
        line = self._chance.choice([" {}", "<p>{}</p>"]).format(line)
        if "©" in line and self._chance.random() < 0.3:
            return f"<p>{line}</p>"
        return self._part("footer", self._some(lambda: self._links(2)) + line)

    def _advert(self) -> str:
        template = self._chance.choice(["{}", "<p>{}</p>", '<a href="/">{}</a>'])
        return self._part(
            "advert", template.format(self._text(15 if self._style == "bare" else 50))
        )

    def _notice(self) -> str:
        button = self._some(lambda: "<button>ok</button>")
        return self._part("notice", f"<p>{self._text(35)}</p>{button}")

    def _form(self) -> str:
        template = self._chance.choice(["{}", "<p>{}</p>", "<label>{}</label>"])
        return (
            f"<form>{template.format(self._text(20))}<input><button>go</button></form>"
        )

    def _comments(self) -> str:
        template = self._chance.choice(
            ["<div>{}</div>", "<li>{}</li>", "<article>{}</article>"]
        )
        author_template = self._chance.choice(
            ["<b>{}</b>", '<a href="/">{}</a>', "<h4>{}</h4>"]
        )
        if self._style != "bare" or self._has_article_element:
            template = self._chance.choice(
                [template, "{}", self._part("comment", "{}")]
            )
            author_template = self._chance.choice([author_template, ""])
        comments = [
            template.format(
                f"{author_template.format(self._text(2))}<p>{self._text(70)}</p>"
            )
            for _ in range(self._chance.choice([1, 2, 4, 9]))
        ]
        return self._part(
            "comment", self._some(lambda: "<h3>replies</h3>") + "".join(comments)
        )

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._text(max_words)}</a>'
            for _ in range(self._chance.randint(2, 6))
        ]
        list_items = "".join(f"<li>{link}</li>" for link in links)
        return self._chance.choice([f"<ul>{list_items}</ul>", " | ".join(links)])

    def _part(self, role: str, inner_html: str) -> str:
        if self._style == "semantic" and role in _SEMANTIC_TAGS:
            tag = _SEMANTIC_TAGS[role]
            tag = self._chance.choice([tag, tag, "main"]) if role == "content" else tag
            return f"<{tag}>{inner_html}</{tag}>"
        if self._style == "bare" and self._chance.random() < 0.2:
            return f"<tr><td>{inner_html}</td></tr>"
        class_name = (
            ""
            if self._style == "bare"
            else self._chance.choice(HINT_WORDS[role].split())
        )
        suffix = self._chance.choice(["", "", "", "-content"]) if class_name else ""
        tag = (
            "div"
            if "<" in inner_html or not class_name
            else self._chance.choice(["div", "p"])
        )
        return f'<{tag} class="{class_name}{suffix}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        templates = ["{}", "{}", "{}", "<div>{}</div>"]
        if self._style != "bare":
            templates += ['<div class="main">{}</div>', "<main>{}</main>"]
        return self._chance.choice(templates).format(inner_html)

    def _some(self, *renderers: Callable[[], str]) -> str:
        return "".join(render() for render in renderers if self._chance.random() < 0.5)

    def _own_text(self, max_words: int = 60) -> str:
        self._content.append(self._text(max_words).upper())
        return self._content[-1]

    def _text(self, max_words: int) -> str:
        n_words = self._chance.randint(1 + max_words // 5, max_words)
        return " ".join("x" * self._chance.randint(2, 9) for _ in range(n_words))
