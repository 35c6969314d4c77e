"""Licence notices by SPDX identifier (``BSD`` stands for its two- and three-clause forms).

Each licence has the notices that authors put into their files, the text of
short licences, and sentences of long ones that no other licence here contains.
"""

from __future__ import annotations

_FREE_SOFTWARE = ("This {thing} is free software{colon} you can redistribute it and/or modify it under the terms of the GNU {name} "
                  "as published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
                  "later version.")
_PROGRAM = {"thing": "program", "colon": ":"}
_DEED = "This work is licensed under a Creative Commons {} International License."
_DEED_SHORT = "Licensed under {}."
_DISCLAIMER = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
               "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS")

NOTICES = {
    "AGPL-3.0": (
        _FREE_SOFTWARE.format(**_PROGRAM, name="Affero General Public License", version=3),
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically "
        "designed to ensure cooperation with the community in the case of network server software."),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 "
        "of this document."),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met",),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and "
        "transmit the Software"),
    "CC-BY-4.0": (_DEED_SHORT.format("CC BY 4.0"), _DEED.format("Attribution 4.0")),
    "CC-BY-NC-4.0": (_DEED_SHORT.format("CC BY-NC 4.0"), _DEED.format("Attribution-NonCommercial 4.0")),
    "CC-BY-SA-4.0": (_DEED_SHORT.format("CC BY-SA 4.0"), _DEED.format("Attribution-ShareAlike 4.0")),
    "CC0-1.0": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide. This software is distributed without any warranty.",
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined "
        "below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of authorship and/or a "
        "database (each, a \"Work\")."),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        _FREE_SOFTWARE.format(thing="program", colon=";", name="General Public License", version=2),
        "This General Public License applies to most of the Free Software Foundation's software and to any other program whose "
        "authors commit to using it."),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        _FREE_SOFTWARE.format(**_PROGRAM, name="General Public License", version=3),
        "We, the Free Software Foundation, use the GNU General Public License for most of our software; it applies also to any other "
        "work released this way by its authors."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",),
    "LGPL-2.1": (
        _FREE_SOFTWARE.format(thing="library", colon=";", name="Lesser General Public License", version=2.1),
        "This license, the Lesser General Public License, applies to some specially designated software packages--typically "
        "libraries--of the Free Software Foundation and other authors who decide to use it."),
    "LGPL-3.0": (
        _FREE_SOFTWARE.format(**_PROGRAM, name="Lesser General Public License", version=3),
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General "
        "Public License, supplemented by the additional permissions listed below."),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
        "shall be included in all copies or substantial portions of the Software. " + _DISCLAIMER),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
        "\"Covered Software\" means Source Code Form to which the initial Contributor has attached the notice in Exhibit A, the "
        "Executable Form of such Source Code Form, and Modifications of such Source Code Form"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial "
        "or non-commercial, and by any means.",),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions",),
}
