"""Test text statistics, fertility and quality verdicts on synthetic prose and corrupted text."""

import base64
import random
from collections import Counter
from math import log2

import pytest

from starloom.llm import queries
from starloom.llm.fertility import Vocabulary, main_script
from starloom.llm.inputs import PIECE_MODEL, get_tokenizer_dir, get_tokenizer_path
from starloom.llm.quality_rules import (
    FERTILITY_BANDS,
    FertilityBand,
    QualityRules,
    evaluate_quality,
)
from starloom.llm.repetition import COUNTS
from tests.llm.brute_force import compute_text_stats
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    generate_words,
)

PROSE = {
    "Latin": "The river rose during the night, and by morning the lower streets were under water."
    " People carried their furniture upstairs while the baker handed out bread from a boat. Nobody"
    " could remember such a spring. When the flood finally drained away, it left a layer of fine"
    " mud on every floor, and the council met to discuss a higher wall. The plan was expensive, but"
    " after a long evening of argument most members agreed that waiting would cost even more.",
    "Cyrillic": "Ночью река вышла из берегов, и к утру нижние улицы оказались под водой. Жители"
    " переносили мебель на верхние этажи, а пекарь раздавал хлеб прямо из лодки. Такой весны никто"
    " не помнил. Когда вода наконец ушла, городской совет собрался, чтобы обсудить новую дамбу.",
    "Greek": "Το ποτάμι ανέβηκε τη νύχτα και το πρωί οι χαμηλοί δρόμοι ήταν γεμάτοι νερό. Οι"
    " κάτοικοι μετέφεραν τα έπιπλα στον επάνω όροφο, ενώ ο φούρναρης μοίραζε ψωμί από μια βάρκα.",
    "Arabic": "ارتفع النهر خلال الليل وفي الصباح كانت الشوارع المنخفضة مغمورة بالمياه. نقل السكان"
    " أثاثهم إلى الطابق العلوي بينما كان الخباز يوزع الخبز من قارب صغير.",
    "Hebrew": "הנהר עלה במהלך הלילה ובבוקר הרחובות הנמוכים היו מוצפים במים. התושבים העבירו את"
    " הרהיטים לקומה העליונה בזמן שהאופה חילק לחם מתוך סירה קטנה.",
    "Devanagari": "रात में नदी का पानी बढ़ गया और सुबह तक निचली गलियाँ डूब चुकी थीं। लोग अपना सामान"
    " ऊपर ले गए जबकि दुकानदार नाव से रोटी बाँट रहा था।",
    "Thai": "เมื่อคืนน้ำในแม่น้ำสูงขึ้น พอถึงเช้าถนนด้านล่างก็จมอยู่ใต้น้ำ"
    " ชาวบ้านช่วยกันขนของขึ้นชั้นบน ส่วนคนทำขนมปังพายเรือออกไปแจกอาหาร",
    "Han": "夜里河水上涨，到了早晨，低处的街道已经被淹没。居民们把家具搬到楼上，面包师划着小船分发面包。"
    "谁也不记得有过这样的春天。洪水退去以后，市议会开会讨论是否修建更高的堤坝。",
    "Hiragana": "夜のうちに川の水が増えて、朝には低い通りが水につかっていた。人々は家具を二階へ運び、"
    "パン屋は小さな舟からパンを配っていた。こんな春はだれも覚えていなかった。",
    "Hangul": "밤사이 강물이 불어나 아침에는 낮은 거리가 모두 물에 잠겼다. 주민들은 가구를 위층으로 옮겼고"
    " 빵집 주인은 작은 배를 타고 빵을 나누어 주었다. 이런 봄은 아무도 기억하지 못했다.",
}


def _run_quality_rules(spark, texts, rules=QualityRules()):
    return collect_sorted_by_doc_id(
        evaluate_quality(documents(spark, texts), get_tokenizer_dir(), rules)
    )


def test_text_stats_match_brute_force(spark):
    rng, fragments = random.Random(7), [
        "a",
        "b",
        "é#",
        "<|>",
        " ",
        " ",
        "\n",
        "\r\n",
        "\xa0",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)),
    ]
    for row, text in zip(_run_quality_rules(spark, texts), texts, strict=True):
        assert {name: row[name] for name in COUNTS} == compute_text_stats(text)
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)


def test_length_and_repetition_thresholds_are_inclusive(spark):
    def generate_with_repeat(length: int) -> list[str]:
        return (
            generate_words(1, 5) + generate_words(2, length - 10) + generate_words(1, 5)
        )

    rows = _run_quality_rules(
        spark,
        map(
            " ".join,
            [
                generate_words(1, 9),
                generate_words(1, 10),
                generate_with_repeat(49),
                generate_with_repeat(50),
            ],
        ),
    )
    assert [row.reason for row in rows] == ["n_words", None, "n_repeat_words", None]


def test_fertility_metrics_match_sentencepiece_tokens(piece_model, piece_library):
    text = "the cat\nand the 𝔘 and the dog"
    counts = Counter(piece_library.encode(text))
    total = counts.total()
    assert Vocabulary.load(piece_model).meter()(text) == pytest.approx(
        (
            total,
            len(text) / total,
            4 / total,
            -sum(n / total * log2(n / total) for n in counts.values()),
            -log2(sum(n * (n - 1) for n in counts.values()) / (total * (total - 1))),
        )
    )


@pytest.mark.parametrize("vocabulary", FERTILITY_BANDS)
def test_prose_is_within_fertility_band_for_its_script(spark, vocabulary):
    scripts = [script for script in PROSE if script in FERTILITY_BANDS[vocabulary]]
    rules = QualityRules(min_words=1, bands={vocabulary: FERTILITY_BANDS[vocabulary]})
    rows = _run_quality_rules(spark, map(PROSE.get, scripts), rules)
    assert [(row.script, row.reason) for row in rows] == [
        (script, None) for script in scripts
    ]


def test_rejects_low_quality_text_with_expected_reason(spark):
    rng = random.Random(8)
    runes = (chr(rng.randrange(0x16A0, 0x16EA)) for _ in range(200))
    samples_by_reason = {
        "chars_per_token": [
            base64.b64encode(rng.randbytes(30)).decode() for _ in range(40)
        ],
        "fallback_share": [
            word + rune
            for word, rune in zip(generate_words(1, 200), runes, strict=True)
        ],
        "collision_entropy": [f"{word} |" for word in generate_words(1, 200)],
        "no_letters": list(map(str, range(200))),
    }
    rows = _run_quality_rules(spark, map(" ".join, samples_by_reason.values()))
    assert [(row.base_failed, row.kept, row.reason) for row in rows] == [
        (False, False, reason) for reason in samples_by_reason
    ]


def test_language_band_overrides_script_band_and_second_vocabulary_can_accept(spark):
    accept_all = FertilityBand(0, 99, 1, 0)
    reject_all = FertilityBand(50, 99, 1, 0)
    strict_bands = {PIECE_MODEL: {"Latin": accept_all, "Latin/xx": reject_all}}
    docs = documents(spark, [PROSE["Latin"]] * 3).selectExpr(
        "*", "array('xx', 'yy', NULL)[int(doc_id)] AS lang"
    )
    rows = collect_sorted_by_doc_id(
        evaluate_quality(docs, get_tokenizer_dir(), QualityRules(bands=strict_bands))
    )
    assert [row.kept for row in rows] == [False, True, True]
    rows = collect_sorted_by_doc_id(
        evaluate_quality(
            docs,
            get_tokenizer_dir(),
            QualityRules(bands=FERTILITY_BANDS | strict_bands),
        )
    )
    assert rows[0].kept and rows[0].vocabulary != rows[1].vocabulary == PIECE_MODEL


@pytest.mark.parametrize("vocabulary", FERTILITY_BANDS)
def test_measures_long_character_run_without_truncation(vocabulary):
    measure = Vocabulary.load(get_tokenizer_path(vocabulary)).meter()
    short, long = (measure("a" * size + " " * size) for size in (20_000, 1_200_000))
    assert long.n_tokens == pytest.approx(60 * short.n_tokens, rel=0.01)


def test_main_script_returns_script_with_most_letters():
    assert list(map(main_script, ["ab где 123", "ᚠᚢ a", "?!"])) == [
        "Cyrillic",
        "Other",
        "None",
    ]


def test_query_agrees_with_quality_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    verdicts = queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    labelled_df = verdicts.join(labels, "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(labelled_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.2
