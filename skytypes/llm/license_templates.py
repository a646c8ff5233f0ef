"""Text templates matched by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """License text to search for and the label to assign to its matches.

    ``slack`` is the maximum number of words inserted or deleted at any one position.
    ``similarity`` is the minimum fraction of words that must match in order. The defaults require
    an exact word-for-word match.
    """

    label: str
    text: str
    slack: int = 0
    similarity: float = 1.0


def _make_notice_template(label: str, text: str) -> LicenseTemplate:
    return LicenseTemplate(label, text, slack=4, similarity=0.7)


# Names of the four most common license families.
FAMILY_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Names of other licenses and usage restrictions.
OTHER_NAMES = (
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# Opening sentences of standard license notices.
NOTICES = (
    _make_notice_template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    _make_notice_template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License",
    ),
    _make_notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    _make_notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    _make_notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    _make_notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = (*FAMILY_NAMES, *OTHER_NAMES, *NOTICES)
