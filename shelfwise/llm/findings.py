"""Labelled findings to train the secret scan on.

Every line holds one value whose label is known because the line was made for
it: random keys and passwords in the places where they leak, and look-alikes in
the same and other places. All values are made up.
"""

from __future__ import annotations

import base64
import random

from pyspark.sql import DataFrame, SparkSession

SEED = 13
LINES_EACH = 12

NAMES = ["token", "secret", "password", "passwd", "pwd", "api_key", "API_KEY", "access_key", "private_key", "credential", "auth", "DB_PASSWORD", "my_service_token"]
ASSIGNED = ["{}={}", "{} = {}\n", "{}: {}\n", '{} = "{}"', "{}='{}'", '"{}": "{}",', "export {}={}", "http://a.org/x?{}={}&page=2"]
# Other places of credentials.
CARRIED = ["Authorization: Bearer {}", "postgres://admin:{}@db/main", "amqp://me:{}@10.0.0.7:5672", "curl -H 'X-Auth: {}' http://a.org", "https://bot:{}@a.org/repo.git"]
# Places where long values are no credentials.
PLAIN = ["order {} was sent", "card {} too", "commit {} fixes it", "sha256 {} of the file", "the id {} is new", "see {} for more", "{}", "call {} now", "isbn {}", "build {} passed"]

WORDS = [
    "patience", "never", "nothing", "work", "practice", "love", "unknown", "required", "optional", "hidden", "people", "summer", "none", "empty", "expired", "invalid",
]  # words that follow "the secret:" and the like
CODE = [
    "None", "True", "False", "null", "nil", "undefined", "str", "string", "String", "int", "bool", "bytes", "Any", "os.environ", "settings.TOKEN", "config.password", "self.token",
    "request.auth", "args.password", "getpass.getpass", "process.env.KEY", "secrets.token_hex", "default_password", "password_field", "user_token", "$PASSWORD", "$1", "input", "required=True",
]  # values, types and names of program text


def _keys(pick: random.Random) -> list[str]:
    """One random value of each common form of key and password."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    some = lambda alphabet, low, high: "".join(pick.choices(alphabet, k=pick.randint(low, high)))
    mixed = letters + letters.upper() + "0123456789"
    word = some(letters, 5, 9)
    hexed = some("0123456789abcdef", 24, 64)
    return [
        hexed, hexed[:40], hexed.upper(), some(mixed, 12, 24), some(mixed, 24, 48), base64.b64encode(pick.randbytes(pick.randint(15, 40))).decode(),
        some(letters, 2, 4) + "_" + some(mixed, 24, 40), word + some("0123456789", 1, 4), word.capitalize() + some("0123456789", 2, 4) + "!", word + pick.choice("!#$%*"),
        some(letters, 5, 12) + pick.choice("!#$%*+"), some(letters, 3, 5) + pick.choice("-#!&") + some(mixed, 3, 6),
    ]


def _look_alikes(pick: random.Random) -> list[str]:
    """One random long value of each common form that is no credential."""
    digits = lambda n: "".join(pick.choices("0123456789", k=n))
    hexed = "".join(pick.choices("0123456789abcdef", k=64))
    words = pick.sample(WORDS, 4)
    return [digits(16), digits(16), digits(pick.randint(17, 24)), hexed[:40], hexed, "-".join([*words[:3], digits(4)]), "/".join([*words, f"part-{digits(2)}"]), "_".join([*words[:3], digits(1)])]


def made_findings(spark: SparkSession) -> DataFrame:
    """Lines as documents (doc_id, text, source) with ``value`` and its ``label``,
    1.0 for a credential."""
    pick = random.Random(SEED)
    lines: list[tuple[str, str, float]] = []
    add = lambda text, value, label: lines.append((f"{pick.choice(WORDS)} {pick.choice(WORDS)} {text}", value, label))
    for _ in range(LINES_EACH):
        for place in ASSIGNED:
            for value in _keys(pick):
                add(place.format(pick.choice(NAMES), value), value, 1.0)
            for value in (*CODE, *WORDS) if '"' not in place and "'" not in place else ():
                add(place.format(pick.choice(NAMES), value), value, 0.0)
            if '"' in place:
                phrase = " ".join(pick.sample(WORDS, 3))
                add(place.format("password", phrase), phrase, 1.0)
        for place in CARRIED:
            for value in _keys(pick):
                add(place.format(value), value, 1.0)
        for place in PLAIN:
            for value in _look_alikes(pick):
                add(place.format(value), value, 0.0)
    return spark.createDataFrame([(-1 - n, text, "", value, label) for n, (text, value, label) in enumerate(lines)], "doc_id long, text string, source string, value string, label double")
