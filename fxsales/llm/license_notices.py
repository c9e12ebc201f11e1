"""Short licence notices as they are published, by SPDX-style name."""

TEXTS = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version."],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

# What licences are called where a notice only names them.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License"],
    "GPL-3.0": ["GNU General Public License v3.0", "GNU GPL v3", "GPLv3"],
    "GPL-2.0": ["GNU General Public License v2.0", "GNU GPL v2", "GPLv2"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0", "GNU LGPL v3", "LGPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License v2.1", "GNU LGPL v2.1", "LGPLv2.1"],
    "AGPL-3.0": ["GNU Affero General Public License v3.0", "GNU AGPL v3", "AGPLv3"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License 1.0"],
    "Zlib": ["Zlib License"],
    "Unlicense": ["Unlicense"],
}
CREATIVE_COMMONS = {f"CC-{kind}-{version}": f"CC {kind} {version}" for version in ("4.0", "3.0")
                    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")} | {"CC0-1.0": "CC0 1.0"}


def _notices() -> dict[str, list[str]]:
    """All texts, and for every licence the notices that name it or give its identifier."""
    found = {license: list(texts) for license, texts in TEXTS.items()}
    for license, names in NAMES.items():
        found.setdefault(license, []).extend(
            f"{verb} under {'the ' if ' ' in name else ''}{name}" for name in names for verb in ("Licensed", "Released"))
    for license, name in CREATIVE_COMMONS.items():
        found[license] = [f"Licensed under {name}"]
    for license, texts in found.items():
        endings = ("", "-only", "-or-later") if "GPL" in license else ("",)
        if license != "BSD":  # the opening words of several licences, which have identifiers of their own
            texts.extend(f"SPDX-License-Identifier: {license}{ending}" for ending in endings)
    return found


NOTICES = _notices()
