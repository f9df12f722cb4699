from pyspark.sql.functions import col, lit

from streamtally.llm.license_rules import LicenseRule
from streamtally.llm.licenses import scan_licenses
from tests.llm.support import index_by_id, documents, random_text
from tests.support import bag, create_df, get_physical_plan

# These notices are abridged from public license texts. The copyright holders are fictional.
MIT = """Copyright (c) 2020 Example Inc. and others

Permission is hereby granted, free of charge, to any person obtaining
a copy of this software, subject to the following conditions:

The above copyright notice and this permission notice shall be
included in all copies. {extra}

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD_TEMPLATE = """/* All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice. {third}
 * THIS SOFTWARE IS PROVIDED BY THE AUTHOR ``AS IS'' AND ANY EXPRESS OR
 * IMPLIED WARRANTIES ARE DISCLAIMED. */"""
ENDORSEMENT_CLAUSE = """3. Neither the name of Example may be used to endorse or promote products
 * derived from this software without specific prior written permission."""
GPL = """# This program is free software: you can redistribute it and/or modify it under the terms
# of the GNU General Public License as published by the Free Software Foundation, either
# version 2 of the License, or any later version. See the GNU General Public License for details."""

EXPECTED_LICENSES_BY_NOTICE = {
    MIT.format(extra=""): ["MIT"],
    MIT.format(extra="This permission ends on Friday."): [],
    BSD_TEMPLATE.format(third=""): ["all-rights-reserved", "BSD-2-Clause"],
    BSD_TEMPLATE.format(third=ENDORSEMENT_CLAUSE): [
        "all-rights-reserved",
        "BSD-3-Clause",
    ],
    "\n\n".join(reversed(MIT.format(extra="").split("\n\n"))): [],
    GPL: ["GPL-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Under the GNU Lesser General Public Licence v2.1": ["LGPL-2.1"],
    "heading\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "Subject to the terms of the Mozilla Public License, v. 2.0. More.": ["MPL-2.0"],
    "Released under the MIT License\nLicensed under CC BY-NC 4.0.": [
        "MIT",
        "CC-BY-NC-4.0",
    ],
    "Creative Commons Attribution-ShareAlike 4.0 International": ["CC-BY-SA-4.0"],
    "// SPDX-License-Identifier: GPLv3": ["GPL-3.0"],
    "All rights reserved. All rights reserved.": ["all-rights-reserved"],
    "This is not licensed under the MIT License.": [],
    "Submit your driving licence to the permit office.": [],
    f"{random_text(100_000, 1)}. Released under the MIT License.": ["MIT"],
    random_text(50, 2): [],
    "": [],
    None: [],
}


def test_detects_licenses_by_sentence_sequence(spark):
    actual = index_by_id(scan_licenses(documents(spark, EXPECTED_LICENSES_BY_NOTICE)))
    assert [
        actual[doc_id].licenses for doc_id in range(len(EXPECTED_LICENSES_BY_NOTICE))
    ] == list(EXPECTED_LICENSES_BY_NOTICE.values())
    assert actual[1].sentence_ids == [
        "unknown",
        "mit-grant",
        "mit-notice",
        "unknown",
        "as-is",
    ]
    assert actual[1].n_unknown == 2
    strictest_by_id = {
        doc_id: (row.license, row.license_family) for doc_id, row in actual.items()
    }
    assert strictest_by_id[2] == ("BSD-2-Clause", "permissive")
    assert strictest_by_id[10] == ("CC-BY-NC-4.0", "restricted")
    assert strictest_by_id[len(EXPECTED_LICENSES_BY_NOTICE) - 1] == (None, None)


def test_handles_custom_rules_duplicate_rows_and_column_name_collisions(spark):
    rows = [(None, "House terms apply. House terms end.")] * 2
    docs = create_df(spark, rows, "doc_id bigint, text string")
    docs = docs.withColumns({"licenses": lit(1), "_fields": lit("mine")})
    sentences = [("opening", "terms apply"), ("closing", "terms end")]
    actual = scan_licenses(
        docs, sentences, [LicenseRule("House", "own", "opening closing")], ["house"]
    )
    actual = actual.select("license", "license_family", "_fields")
    assert bag(actual) == {("House", "own", "mine"): 2}


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    empty_df = spark.range(0).select(col("id").cast("string").alias("text"))
    actual = scan_licenses(empty_df)
    assert not any(
        operator in get_physical_plan(actual)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert actual.collect() == []
