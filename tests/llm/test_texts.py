"""Pages, chats, pieces, personal data, leaks and classifiers on small made-up rows."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from wordcast.llm.benchmark_leaks import find_leaks
from wordcast.llm.chats import DEFAULT_TEMPLATE, FILTERS, format_conversations, read_conversations
from wordcast.llm.page_text import extract_main_text, main_text, page_blocks
from wordcast.llm.personal_data import find_personal_data, redact_personal_data
from wordcast.llm.pieces import PieceEncoder, decode_pieces, default_model_path, encode_pieces, load_pieces
from wordcast.llm.quality import keep_good_text, score_quality
from wordcast.llm.templates import Const, Emit, TemplateError, compile_template, fold, parse
from wordcast.llm import toxicity
from wordcast.llm.toxicity import build_index, fit_curve, nearest_examples, score_toxicity, text_terms
from wordcast.llm.words import text_chunks


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body class="x"><header><h1>Site</h1></header>
    <nav><ul><li><a href="/">Home</a><li>More</ul></nav><div class="cookie-notice">We use cookies, really.</div>
    <article><h1>Fish &amp chips</h1><p>One <b>bold</b>
      claim,&nbsp;here.<p>Second&#33; <!-- no --> part</p><div class="comments"><p>I disagree, strongly, with this.</p></div></article>
    <aside>Other.</aside><form>Mail: <input></form><footer>&copy; 2020</footer></body>"""
    assert main_text(page) == "Fish & chips\nOne bold claim, here.\nSecond! part"
    assert main_text("plain text") == "plain text"
    assert main_text("<p>cut off <b") == "cut off"


def test_short_paragraphs_in_blocks_of_their_own():
    paragraphs = ["Long words, and more. " * 200, "A short remark, no more.", "Some words follow. " * 5, "The end of it."]
    menu = "<div><ul><li>Home</li><li>More</li></ul></div>"
    page = f"<body>{menu}{''.join(f'<div><p>{text}</p></div>' for text in paragraphs)}</body>"
    assert main_text(page) == "\n".join(text.strip() for text in paragraphs)


ARTICLE = "<article><h1>Big news</h1><p>" + "Some words, and more. " * 9 + '</p><p class="market-share">Short one.</p></article>'


@pytest.mark.parametrize(
    "around",
    [
        '<div class="has-sidebar">{}</div>', '<div class="page no-header">{}</div>', '<form class="sidebar">{}</form>',
        "<svg-icon></svg-icon>{}", "<svg/>{}<svg><text>Logo</text></svg>", "<nav>Home, or away</nav>{}<footer>All rights, and more.</footer>",
        '{}<div class="comments"><p>Nice post, thank you all for it.</p></div>', "<div>" * 3000 + "{}",
    ],
)
def test_article_stays_whole_whatever_is_around_it(around):
    text = "Big news\n" + " ".join(["Some words, and more."] * 9) + "\nShort one."
    assert main_text(f"<body>{around.format(ARTICLE)}</body>") == text


def test_ratios_choose_the_text():
    page = f"<body><div><ul><li>Home</li><li>About</li></ul></div>{ARTICLE}<div><ul><li>Imprint</li></ul></div></body>"
    blocks, _ = page_blocks(page)
    assert [block.text for block in blocks][:2] == ["Home", "About"]
    # Plain sections without telling names: only their ratios tell them from the article.
    assert main_text(page).startswith("Big news\n") and main_text(page).endswith("Short one.")


def test_pages_without_text(spark):
    rows = [(1, None, None), (None, "u", ""), (1, "u", "<nav>x</nav>"), (2, "u", "<p>a</p>")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert sorted(r.text for r in found) == ["", "", "", "a"]


def test_templates_fold_and_refuse():
    tree = fold(parse('a{% if "x" == "x" %}b{{ "c" }}{% else %}n{% end %}d', FILTERS), {"==": lambda a, b: a == b})
    assert tree == (Emit(Const("abcd")),)
    for wrong in ("{{ open('x') }}", "{{ a.b() }}", "{{ a | unknown }}", "{% for x %}{% end %}", "{% if a %}", "{% end %}"):
        with pytest.raises(TemplateError):
            compile_template(wrong, FILTERS)


def test_chats_round_trip(spark):
    pick = random.Random(2)
    parts = ["<turn>", "</turn>", "\\", "\n", "a", "### Assistant:", " ", "<", "\n</turn>\n", "é"]  # made-up control strings
    rows = []
    for conversation in range(60):
        for turn in range(pick.randint(1, 4)):
            text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 7)))
            rows.append((conversation, turn, pick.choice(["user", "assistant", "x\ny"]), text or None))
    turns = spark.createDataFrame(pick.sample(rows, len(rows)), "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in read_conversations(format_conversations(turns, DEFAULT_TEMPLATE)).collect()}
    for conversation in range(60):
        own = [(role, text or "") for i, _, role, text in rows if i == conversation]
        assert [tuple(t) for t in found[conversation].turns] == own
        assert found[conversation].learned_text == "".join(text for role, text in own if role == "assistant")


@pytest.fixture(scope="module")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the piece model")
    return default_model_path()


def test_pieces_equal_the_library(spark, documents, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    table = load_pieces(model_path)
    encoder, pick, pieces = PieceEncoder(table), random.Random(1), list(table.ids)
    signs = "  ▁ab the in**==--//##0123\n\té日😀\x00AaaaaBbreturn_(){};<>|."
    texts = ["", " ", "a" * 3000, " " * 500 + "x", "\n\n", "ﬀ"]
    texts += ["".join(pick.choice(signs) for _ in range(pick.randint(0, 30))) for _ in range(4000)]
    texts += ["".join(pick.choice(pieces) for _ in range(pick.randint(1, 5))).replace("▁", " ") for _ in range(4000)]
    assert [encoder.encode(text) for text in texts] == library.encode(texts)
    encoded = encode_pieces(documents(list(enumerate([*texts[:200], None]))), model_path)
    found = {r.doc_id: (r.ids, r.decoded) for r in encoded.collect()}
    assert found == {i: (library.encode(t), library.decode(library.encode(t))) for i, t in enumerate([*texts[:200], ""])}
    assert {r.doc_id: r.decoded for r in decode_pieces(encoded, model_path).collect()} == {i: t for i, (_, t) in found.items()}


def test_personal_data_is_found_and_hidden(documents):
    # Made up: no address, number or key here belongs to anyone.
    key = "77ab5d1e0c9f4823b6d1a0e95f3c7b2864de10fa"
    texts = [
        "write to jo.doe@mail.example.org, or 10.0.0.255 and 10.0.0.256",
        "card 4539 5787 6362 1486 not 4539 5787 6362 1487, call +49 (30) 901-820.",
        f'the token = "{key}" was left',
        "Licensed under CC BY-NC 4.0. In 2019 we sold 4000 units.",
        None,
        "",
        "9" * 50_000,
    ]
    found = {
        r.doc_id: [(s.kind, (texts[r.doc_id] or "")[s.start : s.end]) for s in r.spans]
        for r in find_personal_data(documents(list(enumerate(texts)))).collect()
    }
    assert found[0] == [("email", "jo.doe@mail.example.org"), ("ip", "10.0.0.255")]
    assert found[1] == [("card", "4539 5787 6362 1486"), ("phone", "+49 (30) 901-820")]
    assert found[2] == [("secret", key)]
    assert found[3] == found[4] == found[5] == found[6] == []
    hidden = {r.doc_id: r.text for r in redact_personal_data(documents(list(enumerate(texts)))).collect()}
    assert hidden[0] == "write to <EMAIL>, or <IP> and 10.0.0.256"
    assert hidden[2] == 'the token = "<SECRET>" was left'


def test_leaks_with_other_values(spark, documents):
    question = (
        "Anna Lee has 12 apples and gives Tom 5 of them . How many of the 12 apples does she still have"
        " after 3 days of rest in town ?"
    )
    changed = question.replace("12", "30").replace("Tom", "Max")
    mixed = question.replace("12", "30", 1)
    items = spark.createDataFrame([(1, question), (2, "too short"), (3, None)], "item_id long, text string")
    texts = [f"before {question} after", f"Once: {changed} end", f"Once: {mixed} end", "nothing of the kind here", None, ""]
    found = find_leaks(documents([*enumerate(texts), (0, f"before {question} after"), (None, question)]), items).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(0, 1, False), (1, 1, True)]


def test_literal_leaks_of_any_case_and_length(spark, documents):
    questions = [
        "why does the żółw swim in the river when every winter day is so cold and long",
        "What is 12 + 35 - 17 * 4 / 2 + 81 - 6 * 33 + 5 ?",
        "Who painted the red door ?",
    ]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    texts = [f"Before that {question} And after ." for question in questions]
    texts += [text.upper() for text in texts] + ["Who painted the door ? The red door"]
    found = find_leaks(documents(list(enumerate(texts))), items).collect()
    assert sorted((r.doc_id, r.item_id, r.share, r.changed) for r in found) == [(i, i % 3, 1.0, False) for i in range(6)]


def test_leaks_with_words_put_in_or_replaced(spark, documents):
    long, median, short = ([f"{kind}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(n)] for kind, n in (("l", 59), ("m", 38), ("s", 15)))
    items = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate((long, median, short))], "item_id long, text string")
    texts = [
        long[20:45],
        [*median[:19], "new", *median[19:]],
        [*median[:12], *median[13:25], *median[26:]],
        [*short[:7], "new", *short[8:]],
        long[:8],
        [*short[:6], *["far"] * 30, *median[:6]],
    ]
    found = find_leaks(documents([(i, " ".join(["start", *words, "end"])) for i, words in enumerate(texts)]), items).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(0, 0, False), (1, 1, False), (2, 1, False), (3, 2, False)]


def test_classifiers_on_held_out_documents(spark, documents):
    pick = random.Random(4)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "en", "in", "on")]
    rows, labels = [], []
    for i in range(900):
        good, toxic = pick.random() < 0.8, pick.random() < 0.2
        text = [pick.choice(words) for _ in range(pick.randint(20, 120))]
        text = text if good else [f"{word}%%%" for word in text]
        if toxic:
            text[pick.randrange(len(text))] = pick.choice(["vileword", "badword"])  # made-up slurs
        rows.append((i, " ".join(text)))
        labels.append((i, int(good), int(toxic)))
    docs = documents([*rows, (1000, None), (1001, "")])
    known = spark.createDataFrame(labels[:600], "doc_id long, quality int, toxic int")
    quality = {r.doc_id: r.score for r in score_quality(docs, known).collect()}
    toxicity = {r.doc_id: r.score for r in score_toxicity(docs, known).collect()}
    assert len(quality) == len(toxicity) == 902
    assert all(0 <= score <= 1 for score in [*quality.values(), *toxicity.values()])
    unseen = labels[600:]
    assert sum((quality[i] >= 0.3) == good for i, good, _ in unseen) >= 0.97 * len(unseen)
    assert sum((toxicity[i] >= 0.5) == toxic for i, _, toxic in unseen) >= 0.99 * len(unseen)
    kept = {r.doc_id for r in keep_good_text(docs, known).collect()}
    assert kept == {i for i, score in quality.items() if score >= 0.3}


def test_toxicity_compares_all_terms(spark, documents):
    pick = random.Random(5)
    texts = [" ".join(f"w{chr(97 + int(26 * pick.random() ** 3))}{chr(97 + pick.randrange(26))}" for _ in range(30)) for _ in range(400)]
    toxic = [i % 8 == 0 for i in range(400)]
    for i in range(0, 400, 8):
        texts[i] += " rareslur" if i < 40 else " commonslur"  # made-up slurs
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, toxic int")
    docs = documents([*enumerate(texts), (1000, texts[1] + " rareslur"), (1001, texts[2] + " unseen"), (1002, "unseen")])
    found = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert found[1000].score >= 0.5 > found[1001].score
    assert found[1002].evidence == []

    index = build_index(docs, labels)
    scale = dict(zip(index.terms.tolist(), index.scale.tolist()))
    hashed = {word: text_terms(next(text_chunks(pa.array([word])))).hashes.tolist()[0] for text in [*texts, "unseen rareslur"] for word in text.split()}

    def vector(text):
        counts = Counter(text.split())
        weights = {word: (1 + math.log(n)) * scale.get(hashed[word], index.new_scale) for word, n in counts.items()}
        norm = math.sqrt(sum(weight**2 for weight in weights.values()))
        return {word: weight / norm for word, weight in weights.items()}

    examples = {i: vector(texts[i]) for i in index.ids.tolist()}
    for i, text in ((1000, texts[1] + " rareslur"), (1001, texts[2] + " unseen"), (3, texts[3])):
        own = vector(text)
        cosines = sorted((sum(weight * other.get(word, 0) for word, weight in own.items()) for j, other in examples.items() if j != i), reverse=True)
        assert [e.similarity for e in found[i].evidence] == pytest.approx(cosines[:15])


def test_blocks_are_skipped_without_losing_neighbours(spark, documents, monkeypatch):
    pick = random.Random(9)
    topics = [[f"t{chr(97 + topic)}{chr(97 + pick.randrange(26))}" for _ in range(15)] for topic in range(20)]
    texts = [" ".join(pick.choices(topics[i % 20], k=20)) for i in range(1500)]
    labels = spark.createDataFrame([(i, int(i % 20 == 0)) for i in range(1500)], "doc_id long, toxic int")
    index = build_index(documents(list(enumerate(texts))), labels)
    held = text_terms(next(text_chunks(pa.array(texts[:80]))))
    looked_up = []

    class Blocks(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, (int, np.integer)):
                looked_up.append(key)
            return np.asarray(super().__getitem__(key))

    weights = index.weights
    monkeypatch.setitem(index.__dict__, "weights", weights._replace(blocks=weights.blocks.view(Blocks)))
    found = []
    for row in range(80):  # one text at a time, so that every block looked up counts
        own = held.rows == row
        found += nearest_examples(index, toxicity.Terms(held.rows[own] * 0, held.hashes[own], held.counts[own]), np.array([row]))
    assert 0 < len(looked_up) < 0.3 * 80 * len(weights.blocks)
    monkeypatch.setattr(toxicity, "PROMISING", len(weights.blocks))  # no bound, so all blocks are looked up
    for (places, cosines), (all_places, all_cosines) in zip(found, nearest_examples(index, held, np.arange(80)), strict=True):
        assert places.tolist() == all_places.tolist()
        assert cosines == pytest.approx(all_cosines)


def test_votes_become_probabilities():
    pick = np.random.default_rng(3)
    votes = pick.uniform(0.01, 0.99, 4000)
    curve = fit_curve(votes, (pick.random(4000) < votes**2 / (votes**2 + (1 - votes) ** 2)).astype(int))
    assert curve.slope == pytest.approx(2, abs=0.2) and curve.shift == pytest.approx(0, abs=0.2)
    assert fit_curve(votes[:0], votes[:0]) == (1, 0)


def test_classifiers_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (score_quality, score_toxicity):
        assert [r.score for r in score(documents([(1, "a b")]), none).collect()] == [0.5]
        assert score(documents([]), none).count() == 0


def test_texts_are_whole(documents):
    text = "x " * 200_000 + "late@mail.example.org"  # made-up address
    (row,) = find_personal_data(documents([(1, text)])).collect()
    assert [re.sub(r"\s", "", text[s.start : s.end]) for s in row.spans] == ["late@mail.example.org"]
