"""Recognise licences by the sentences that grant them.

A text's sentences are normalised and mapped to identifiers of known licence
sentences. The identifiers, in the order of the text, are then matched against rules: each rule
lists the identifiers that must follow each other for one licence, with anything in between.
All steps are native column expressions over one row, so nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import bind

#: Known licence sentences by identifier, up to the first full stop before a space.
SENTENCES = {
    "mit-name": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-project": "This project is licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software.",
    "apache-name": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                    "in compliance with the License.",
    "apache-basis": "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                    "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
                    "implied.",
    "gpl3-name": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                 "or (at your option) any later version.",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                  "or (at your option) any later version.",
    "gpl2-only-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                       "General Public License version 2 as published by the Free Software Foundation.",
    "gpl2-only-terms": "This program is free software; you can redistribute it and/or modify it under the terms of version 2 "
                       "of the GNU General Public License as published by the Free Software Foundation.",
    "lgpl21-grant": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                    "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                    "License, or (at your option) any later version.",
    "lgpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                   "License, or (at your option) any later version.",
    "agpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                   "License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
                "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                 "that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                   "promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without "
                  "specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "epl2-grant": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                  "License 2.0 which is available at",
    "epl2-v-grant": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                    "License v2.0 which accompanies this distribution",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
                  "and to alter it and redistribute it freely, subject to the following restrictions:",
    "bsl-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                 "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
                 "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to "
                 "permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "cc-by-nc-name": "Licensed under CC BY-NC 4.0.",
    "cc-by-name": "Licensed under CC BY 4.0.",
    "cc-by-sa-name": "Licensed under CC BY-SA 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc0-work": "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work.",
}

#: Licence and the sentences that must follow each other, the longest rules of a licence family first.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-project"]),
    ("Apache-2.0", ["apache-grant", "apache-basis"]),
    ("Apache-2.0", ["apache-name"]),
    ("GPL-3.0-only", ["gpl3-name"]),
    ("GPL-3.0-or-later", ["gpl-grant", "gpl-hope"]),
    ("GPL-2.0-or-later", ["gpl2-grant", "gpl-hope"]),
    ("GPL-2.0-only", ["gpl2-only-grant"]),
    ("GPL-2.0-only", ["gpl2-only-terms"]),
    ("LGPL-2.1-or-later", ["lgpl21-grant"]),
    ("LGPL-3.0-or-later", ["lgpl3-grant"]),
    ("AGPL-3.0-or-later", ["agpl3-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-grant"]),
    ("EPL-2.0", ["epl2-grant"]),
    ("EPL-2.0", ["epl2-v-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["bsl-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-work"]),
    ("CC-BY-4.0", ["cc-by-name"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-work"]),
    ("CC0-1.0", ["cc0-work"]),
]

#: A licence that a fuller match of another one includes.
INCLUDED = {"BSD-3-Clause": "BSD-2-Clause"}

#: Parts of normalised sentences that name the program, its holder or an address, which differ from text to text.
VARIABLE = (r"^.{1,200}? is free software (?=you can redistribute)|^.{1,200}? (?=is distributed in the hope)|"
            r"^(?:\d+ )?neither the names? of .{1,200}? (?=nor the names? of)|"
            r"(?<=which is available at) .*$|(?<=which accompanies this distribution) .*$")

#: Every known sentence has one of these; other texts are passed over.
KEYWORDS = r"licen|permission|redistribut|warrant|public\s+domain|copyright"

#: Ends of sentences: closing marks before white space, with a line end as one of its own or not.
BREAKS = {"lines": r"[.!?:]+\s+|\n", "wrapped": r"[.!?:]+\s+"}


def normalise(sentence: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one space, without variable parts."""
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " ")), VARIABLE, "")


def _plain(sentence: str, breaks: str) -> str:
    """A known sentence as ``normalise`` leaves it; if texts are split within it, its longest piece."""
    longest = max(re.split(breaks, sentence), key=len)
    return re.sub(VARIABLE, "", " ".join("".join(c if c.isalnum() else " " for c in longest.lower()).split()))


def sentence_ids(text: Column, breaks: str) -> Column:
    """Identifiers of the known sentences of a text, in its order."""
    known = F.create_map(*(F.lit(x) for name, s in SENTENCES.items() for x in (_plain(s, breaks), name)))
    return F.filter(F.transform(F.split(text, breaks), lambda s: F.when(
        F.lower(s).rlike(KEYWORDS), F.try_element_at(known, normalise(s)))), lambda name: name.isNotNull())


def _matches(ids: Column) -> Column:
    """Licences whose rules the identifiers satisfy."""

    def by_rule(line: Column) -> Column:
        return F.array_compact(F.array(*(
            F.when(line.rlike(" " + " (?:.* )?".join(rule) + " "), F.lit(name)) for name, rule in RULES)))

    line = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
    return F.when(F.size(ids) > 0, bind(line, by_rule)).otherwise(F.array().cast("array<string>"))


def _fullest(found: Column) -> Column:
    """The licences without those that a fuller match includes."""
    for fuller, part in INCLUDED.items():
        found = F.when(F.array_contains(found, fuller), F.array_remove(found, part)).otherwise(found)
    return found


def recognise(docs: DataFrame) -> DataFrame:
    """Add ``sentences`` (identifiers in the order of the text) and ``licenses`` (sorted, without repeats).

    Sentences that are wrapped over several lines count, and so do lines without a closing mark before
    them. A null or empty text has none; all rows and columns stay, columns of these two names are
    replaced, and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<string>")
    hinted = F.lower(text).rlike(KEYWORDS)
    ids = F.array(*(F.when(hinted, sentence_ids(text, breaks)).otherwise(none) for breaks in BREAKS.values()))
    found = bind(ids, lambda x: F.struct(
        F.when(F.size(x[1]) > F.size(x[0]), x[1]).otherwise(x[0]).alias("sentences"),
        bind(F.array_sort(F.array_union(_matches(x[0]), _matches(x[1]))), _fullest).alias("licenses")))
    return docs.withColumn("licenses", found).withColumns({c: F.col("licenses")[c] for c in ("sentences", "licenses")})
