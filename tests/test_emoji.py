"""Short names of emoji in text."""

import pytest

from mediascope.functions import text as T


@pytest.mark.parametrize(("text", "expected"), [
    ("🔥 ❤ ❤️ 🇺🇦!", "fire red_heart red_heart flag_Ukraine"),
    ("🚂 🏠 🌍 ✅", "locomotive house globe_showing_EuropeAfrica check_mark_button"),
    ("🤔 🙏 😊 👍 😢", "thinking_face folded_hands smiling_face_with_smiling_eyes thumbs_up crying_face"),
    ("👍🏽 👍 👍🏿", "thumbs_up_medium_skin_tone thumbs_up thumbs_up_dark_skin_tone"),
    ("👩‍💻 👨🏻‍🚒 🏃‍♀️", "woman_technologist man_firefighter_light_skin_tone woman_running"),
    ("🇩🇪🇨🇭 🏳️‍🌈", "flag_Germanyflag_Switzerland white_flag_rainbow"),
    ("a, b-c\n  Привіт", "a bc Привіт"),
    (None, None),
])
def test_short_names(spark, text, expected):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(T.emoji_to_words("text")).first()[0] == expected
