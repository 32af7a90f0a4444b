"""URL rules, licences, toxicity and language."""

from importlib.metadata import distribution

from conftest import data_root

from carestar.llm import queries
from carestar.llm.languages import train
from carestar.llm.licenses import FULL_TEXTS, scan_licenses
from carestar.llm.url_rules import judge_urls


def test_url_rules(spark):
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    cases = {
        "http://a.example.com/fr/1?x": ("a.example.com", "/fr/1", "com/", "allow"),
        "https://Blog.Example.COM/en/1#t": ("blog.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://x.net/es": ("x.net", "/es", None, "allow"),
        "https://x.net/fr/a://b/": ("x.net", "/fr/a://b/", "net/fr/", "block"),
        "http://com": ("com", "", None, "allow"),
        "http://telecom/": ("telecom", "/", None, "allow"),
        "no-scheme.com/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate([*cases, "http://com"])], "page_id long, url string, host string")
    got = [tuple(r)[1:] for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [*cases.values(), cases["http://com"]]
    assert judge_urls(pages.limit(0), rules).isEmpty() and judge_urls(pages, rules.limit(0)).where("rule is not null").isEmpty()


def test_url_rules_equal_brute_force_also_for_long_hosts(spark):
    rules = [("com", "/", "allow"), ("b.com", "/x/", "block"), ("a.b.com", "/", "allow"), ("a.b.com", "/x/y", "block"), ("com", "", "block"), (None, "/", "block")]
    hosts = ["com", "b.com", "a.b.com", "c.a.b.com", "ab.com", ".com", "com.", "b.org", "n." * 20_000 + "b.com"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x", "/x/", "/x/y/z", "/X/" + "long/" * 5_000)]

    def judged(url):
        host, slash, path = url.removeprefix("http://").partition("/")
        fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
                if h and (host == h or host.endswith("." + h)) and (slash + path).startswith(p)]
        return max(fits)[3:] if fits else (None, "allow")

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in got] == [judged(u) for u in urls]


def test_licenses(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/x.py", "print(1)"), ("a/b/y.py", None), ("a/b/c/LICENSE.txt", "all rights"),
        ("a/b/c/z.py", "code\n# Licensed under the Apache License, Version 2.0.\nmore"), ("a/b/c/w.py", ""), ("q.py", "the license of a poet"),
        (None, "x"), ("b/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("b/b/n.c", "int x;")],
        "path string, text string")
    got = {r["path"]: (r["license"], r["basis"], r["license_folder"]) for r in scan_licenses(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "licence file", None), "a/x.py": ("MIT", "inherited", "a"), "a/b/y.py": ("MIT", "inherited", "a"),
        "a/b/c/LICENSE.txt": ("MIT", "inherited", "a"), "a/b/c/z.py": ("Apache-2.0", "notice", None), "a/b/c/w.py": ("MIT", "inherited", "a"),
        "q.py": (None, "none", None), None: (None, "none", None), "b/COPYING": ("GPL-3.0-only", "licence file", None),
        "b/b/n.c": ("GPL-3.0-only", "inherited", "b")}
    assert scan_licenses(files.limit(0)).isEmpty()


def installed(package: str, name: str) -> str:
    """The licence file that a package was installed with."""
    return next(f for f in distribution(package).files if f.name == name and ".dist-info" in str(f)).read_text()


def test_real_license_files_and_headers(spark):
    gpl = """/* Draws maps.
 * Copyright (C) 2019 A. Writer
 *
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 3
 * of the License, or (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 *
 * You should have received a copy of the GNU General Public License
 * along with this program.  If not, see <http://www.gnu.org/licenses/>.
 */
int main() { return draw(1); }"""
    files = [("m/LICENSE", installed("pytest", "LICENSE")), ("m/a.py", "x = 1"), ("a/LICENSE", installed("packaging", "LICENSE.APACHE")),
             ("b/LICENSE.txt", installed("py4j", "LICENSE.txt")), ("b/c/d.py", "y = 2"), ("g/COPYING", dict(FULL_TEXTS)["GPL-3.0-only"]),
             ("map.c", gpl), ("wrapped.py", "# Licensed under the Apache\n# License, Version 2.0.\nz = 3"),
             ("s/LICENSE", "A story of the sea.\nIt was long.\nReleased under the MIT License.")]
    got = {r["path"]: (r["license"], r["basis"]) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "m/LICENSE": ("MIT", "licence file"), "m/a.py": ("MIT", "inherited"), "a/LICENSE": ("Apache-2.0", "licence file"),
        "b/LICENSE.txt": ("BSD-3-Clause", "licence file"), "b/c/d.py": ("BSD-3-Clause", "inherited"),
        "g/COPYING": ("GPL-3.0-only", "licence file"), "map.c": ("GPL-3.0-or-later", "notice"), "wrapped.py": ("Apache-2.0", "notice"),
        "s/LICENSE": ("MIT", "licence file")}


def test_long_files_of_one_word_lines(spark):
    notice = "\n".join("Licensed under the Apache License, Version 2.0.".split())
    files = [("same.txt", "license\n" * 600_000), ("late.txt", "a\nword\nof\nthe\nsea\n" * 200_000 + notice), ("split.txt", "sea\n" * 227 + notice + "\nsea" * 300)]
    got = {r["path"]: r["license"] for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"same.txt": None, "late.txt": "Apache-2.0", "split.txt": "Apache-2.0"}


def test_a_common_word_does_not_hide_a_notice(spark):
    notice = "This toolkit is released under the MIT License."
    rows = [(f"{i}.txt", notice if i % 10 == 0 else "this toolkit is new" if i % 2 else "a poem") for i in range(2000)]
    found = scan_licenses(spark.createDataFrame(rows, "path string, text string")).where("license = 'MIT'")
    assert found.count() == 200


def test_toxicity_on_held_out_documents(spark):
    folder = str(data_root() / "sf0.1")
    labels = queries.read_table(spark, folder, "labels").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    clean = [r["predicted"] for r in rows if not r["toxic"]]
    toxic = [r["predicted"] for r in rows if r["toxic"]]
    assert sum(clean) < 0.03 * len(clean) and sum(toxic) > 0.6 * len(toxic)  # some labels are noise


def test_language_on_held_out_documents(spark):
    folder = str(data_root() / "sf0.1")
    langs = queries.read_table(spark, folder, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).where("held_out").join(langs, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.98 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_letters_have_no_language():
    model = train(["the cat and the dog", "le chat et le chien"] * 3, ["en", "fr"] * 3)
    assert [model.predict(t) for t in ("\U0001F600\U0001F680 \U0001F44D", "12 + 3", "")] == [("und", 0.0)] * 3
    assert model.predict("\U00020000\U00020001")[0] != "und"  # letters above U+FFFF
