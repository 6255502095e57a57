"""Licence notices in the words that the licences themselves and common file headers use.

Plain phrases such as "general public license" add their own label to that of the notice.
"""

from __future__ import annotations

from hearthledger.llm.licenses import scanned

NOTICES = {
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa-3.0",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International": "cc-by-nc-nd-4.0",
    "see https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa-4.0",
    "CC0 1.0 Universal": "cc0-1.0",
    "SPDX-License-Identifier: MIT": "mit",
    "// SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
    "SPDX-License-Identifier: BSD-2-Clause": "bsd-2-clause",
    "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by,cc-by-sa-4.0",
    "This tool is GPLv3.": "gpl-3",
    "Licence: LGPL-2.1": "lgpl-2.1",
    "released under the GNU AGPL v3": "agpl-3",
    "BSD 3-Clause License": "bsd-3-clause",
    "the 3-clause BSD license": "bsd-3-clause",
    "The MIT License (MIT)": "mit",
    "Licensed under the Apache License, Version 2.0 (the License)": "apache-2.0",
    "the Apache 2.0 license": "apache-2.0",
    "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "made available under the terms of the Eclipse Public License 2.0": "epl-2.0",
    "the GNU General Public License as published by the Free Software Foundation, either version 3 of the License": "gpl,gpl-3",
    "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "gpl,lgpl-2.1",
    "under the terms of the GNU Free Documentation License, Version 1.3": "gfdl-1.3",
    "The Artistic License 2.0": "artistic-2.0",
    "Boost Software License - Version 1.0 - August 17th, 2003": "boost-1.0",
    "made available under the Open Database License": "odbl",
    "licensed under the SIL Open Font License, Version 1.1.": "ofl-1.1",
    "Common Development and Distribution License 1.1": "cddl-1.1",
    "Licensed under the European Union Public Licence v. 1.2": "eupl-1.2",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable": "zlib",
    "Redistribution and use in source and binary forms, with or without modification": "bsd",
    "Neither the name of the copyright holder nor the names of its contributors may be used": "bsd-3-clause",
    "Apache 2.0 was slow, MIT is a university and the EPL match ended 2-0": "",
}


def test_common_notices_get_their_licence(spark):
    got = {r.doc_id: r.labels for r in scanned(spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")).collect()}
    assert {text: got[i] for i, text in enumerate(NOTICES)} == NOTICES
