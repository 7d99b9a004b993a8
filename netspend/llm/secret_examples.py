"""Labelled findings for a first secret classifier.

All of them are made up by rule: random values in the places where real secrets
and their look-alikes stand. Reviewed findings of one's own can be added as
rows of the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EXAMPLES = 15_000


def _hex(n: int, salt: int) -> Column:
    return F.substring(F.sha2(F.concat_ws("-", F.col("id"), F.lit(salt)).cast("binary"), 256), 1, n)


def _mixed(n: int, salt: int) -> Column:
    """Letters of both cases and digits."""
    return F.substring(F.regexp_replace(F.base64(F.unhex(F.concat(_hex(64, salt), _hex(64, salt + 1)))), "[+/=]", ""),
                       1, n)


def _digits(n: int, salt: int) -> Column:
    return F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10 ** n)).cast("string"), n, "7")


def _one_of(salt: int, *texts: str) -> Column:
    return F.element_at(F.array(*map(F.lit, texts)), F.pmod(F.hash("id", F.lit(salt)), F.lit(len(texts))) + 1)


def made_up_findings(spark: SparkSession) -> DataFrame:
    """``before``, ``finding``, ``after``, ``path`` and ``secret`` (1 or 0)."""
    assigned = F.concat(_one_of(1, "token", "api_key", "secret", "password", "auth_token", "access key"),
                        _one_of(2, " = \"", "=", ": '", ": \"", " = "))
    harmless = _one_of(3, "commit ", "sha1 ", "checksum: ", "revision ", "md5=", "etag: \"", "digest ", "build ")
    prose = _one_of(4, "the number ", "was about ", "and then ", "call ", "order ", "see ", "with ")
    path = _one_of(5, "src/app.py", "config/prod.env", "notes", "web", "deploy/main.yml", "src0")
    password = F.concat(_one_of(41, "password", "db_password", "PASSWD", "pwd", "\"password\"", "passphrase"),
                        _one_of(42, " = \"", "='", ": \"", ": '"))
    bare = F.concat(_one_of(43, "password", "DB_PASSWORD", "secret", "API_TOKEN", "auth_token", "pwd"),
                    _one_of(44, "=", ": ", " = "))
    url = F.concat(_one_of(45, "postgres://", "https://", "mongodb://", "see ftp://"),
                   _one_of(46, "admin", "user", "root", "svc-web"), F.lit(":"))
    word = _one_of(47, "hunter", "summer", "dragon", "winter", "blue", "tiger", "Welcome", "kite", "letme", "qwe")
    sign = _one_of(48, "!", "$", "@", ".", "#", "%", "&", "*")
    letters = F.regexp_replace(F.concat(_mixed(40, 49), _mixed(40, 51)), "[0-9]", "")
    plain = _one_of(53, "the", "string", "none", "true", "required", "invalid", "expired", "is", "missing", "null", "a",
                    "optional", "bearer", "word", "every", "something", "whatever", "unknown", "false", "str",
                    "None", "NULL", "True", "False", "nil", "undefined", "Yes", "No", "String", "The", "Optional")
    kinds = [
        (password, F.concat(word, _digits(1, 54), sign, _one_of(55, "x", "", "Y", "z9")), path, 1),
        (password, F.concat(word, _one_of(56, "time", "", "fish", "house")), path, 1),
        (bare, F.concat(word, _digits(2, 57), sign), path, 1), (bare, F.concat(_mixed(5, 58), sign, _mixed(5, 60)), path, 1),
        (assigned, F.concat(_mixed(6, 62), sign, _mixed(7, 64), sign, _mixed(4, 66)), path, 1),
        (assigned, F.substring(letters, 1, 24), path, 1), (bare, F.substring(letters, 1, 32), path, 1),
        (url, F.concat(word, _digits(2, 68), _one_of(69, "", "!", "$x")), path, 1), (url, _mixed(12, 70), path, 1),
        (url, _one_of(72, "pass", "secret", "hunter", "letmein", "sesame"), path, 1),
        (prose, F.concat(F.lit("AKIA"), F.upper(F.substring(letters, 1, 16))), path, 1),
        (prose, F.concat(_one_of(73, "ghp_", "sk_live_", "glpat-", "hf_", "xoxb-"), F.substring(letters, 1, 30)), path, 1),
        (bare, plain, path, 0), (bare, plain, path, 0),
        (F.concat(_one_of(74, "token", "auth", "secret"), _one_of(75, " = \"", ": '")), plain, path, 0),
        (F.when(F.col("id") % 2 == 0, bare).otherwise(password),
         _one_of(76, "<your-password>", "${DB_PASSWORD}", "{{ secret }}", "%(password)s", "$PASSWORD", "<token>"), path, 0),
        (bare, _one_of(77, "os.environ[", "get_token()", "config.password", "self.token", "getpass()", "settings.api_key",
                       "request.headers.get(", "input("), path, 0),
        (assigned, _one_of(78, "must not be empty", "enter your password", "the one you chose", "is not valid here"), path, 0),
        (assigned, _hex(40, 11), path, 1), (assigned, _hex(32, 12), path, 1), (assigned, _mixed(40, 13), path, 1),
        (assigned, _mixed(24, 15), path, 1), (assigned, F.concat(F.lit("ghp_"), _mixed(36, 17)), path, 1),
        (prose, F.concat(F.lit("AKIA"), F.upper(_mixed(16, 19))), path, 1),
        (harmless, _hex(40, 21), path, 0), (harmless, _hex(32, 22), path, 0), (prose, _digits(16, 23), path, 0),
        (prose, F.concat(_hex(8, 24), F.lit("-"), _hex(4, 25), F.lit("-"), _hex(12, 26)), path, 0),
        (prose, F.concat(_one_of(27, "release/notes/", "docs/guide/page-", "images/header-photo-", "user_table_index_"),
                         _digits(3, 28)), path, 0),
        (assigned, F.concat(_one_of(29, "your_api_key_here_", "example-token-value-", "changeme_please_"),
                            _digits(2, 30)), path, 0),
        (assigned, _hex(40, 31), _one_of(32, "tests/data/fake.py", "examples/demo.env", "docs/sample.md"), 0),
    ]
    kind = F.pmod(F.col("id"), F.lit(len(kinds)))
    row = F.element_at(F.array(*[F.struct(b.alias("before"), f.alias("finding"), F.lit("\" and more").alias("after"),
                                          p.alias("path"), F.lit(s).alias("secret")) for b, f, p, s in kinds]),
                       kind.cast("int") + 1)
    return spark.range(EXAMPLES).select(row.alias("r")).select("r.*")
