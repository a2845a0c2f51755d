from __future__ import annotations

import pyarrow as pa

from hourglass.llm.license_texts import TEMPLATES
from hourglass.llm.licenses import LicenseIndex, license_notices

MIT = next(text for name, text in TEMPLATES if name == "MIT" and len(text) > 200)


def test_notices_are_found_with_their_spans(spark):
    reworded = MIT.replace("free of charge, ", "").replace("person obtaining", "person or firm obtaining")
    docs = [
        (1, f"Überschrift\n{reworded.upper()}\nThe end."),
        (2, "Some tea.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License. Bye"),
        (3, "The licence of a driver is under the seat; released under the moon."),
        (4, None),
        (5, ""),
        (6, "tea " * 100_000 + "Licensed under CC BY-NC 4.0."),
        (7, " ".join(MIT.split()[:40])),
        (8, "Released under the BSD License."),
        (9, "License. Tea"),
    ]
    rows = license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = sorted((r.doc_id, r.license, dict(docs)[r.doc_id].encode()[r.start_byte : r.end_byte].decode()) for r in rows)
    assert found == [
        (1, "MIT", reworded.upper().rstrip(".")),
        (2, "Apache-2.0", "Licensed under the Apache License, Version 2.0"),
        (2, "MIT", "Released under the MIT License"),
        (6, "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ]
    assert all(0.8 <= r.coverage <= 1 for r in rows)
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_notice_is_found_under_its_own_name():
    index = LicenseIndex(TEMPLATES)
    texts = pa.array([f"Tea and cake.\n{text}\nMore tea." for _, text in TEMPLATES])
    names = {}
    for text, name, *_ in index.notices(texts):
        names.setdefault(text, []).append(name)
    wrong = [(own, text[:80], names.get(at)) for at, (own, text) in enumerate(TEMPLATES) if names.get(at) != [own]]
    assert wrong == []


def test_close_relatives_keep_their_names():
    gnu = "Foo is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = [gnu.format("Affero General", 3), gnu.format("Lesser General", "2.1"), gnu.format("General", 3), "This file is under the terms of the MPL 2.0.", "Licensed under the Tea License. We like the MIT License."]
    found = [(text, name) for text, name, *_ in LicenseIndex(TEMPLATES).notices(pa.array(texts))]
    assert found == [(0, "AGPL-3.0-or-later"), (1, "LGPL-2.1-or-later"), (2, "GPL-3.0-or-later"), (3, "MPL-2.0")]
