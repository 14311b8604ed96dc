"""What licenses and notices say: phrases in lower-case words, joined by single blanks.

Each entry gives the label, a regular expression and how sure a match is. A
phrase begins with a word that is rare in prose where it can, as the rules for
a word are tried wherever it stands. Among phrases that begin alike, the more
exact one comes first.
"""

from __future__ import annotations

# Passages of license texts.
PASSAGES = (
    ("unicode", "permission is hereby granted free of charge to any person obtaining a copy of the unicode data files", 1.0),
    ("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy", 1.0),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("mit", "rights to use copy modify merge publish distribute sublicen[cs]e and or sell copies", 1.0),
    ("mit", "copyright notice and this permission notice shall be included in all copies", 1.0),
    ("mit", "copyright holders be liable for any claim damages or other liability", 0.9),
    ("mit", "merchantability fitness for a particular purpose and non ?infringement", 0.8),
    ("x11", "consortium shall not be used in advertising or otherwise to promote the sale", 1.0),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("hpnd", "permission to use copy modify and distribute this software and its documentation for any purpose", 1.0),
    ("isc", "disclaims all warranties with regard to this software", 0.9),
    ("bsd", "redistribution and use in source and binary forms with or without modification", 1.0),
    ("bsd", "redistributions of source code must retain the (?:above )?copyright notice", 1.0),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice", 1.0),
    ("bsd-3-clause", "neither the names? of (?:[^ ]+ ){1,12}may be used to endorse or promote products", 1.0),
    ("bsd-4-clause", "advertising materials mentioning features or use of this software must display", 1.0),
    ("bsd", "copyright holders and contributors as is and any express or implied warranties", 1.0),
    ("bsd", "procurement of substitute goods or services loss of use data or profits", 0.9),
    ("zlib", "altered source versions must be plainly marked as such", 1.0),
    ("zlib", "misrepresented you must not claim that you wrote the original software", 1.0),
    ("zlib", "(?:acknowledgment|acknowledgement) in the product documentation would be appreciated but is not required", 1.0),
    ("apache-2.0", "contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free", 1.0),
    ("apache", "licensed to the apache software foundation asf under one or more contributor license agreements", 1.0),
    ("apache", "governing permissions and limitations under the licen[cs]e", 0.8),
    ("apache", "warranties or conditions of any kind either express or implied", 0.8),
    ("apache-1.1", "product includes software developed by the apache software foundation", 1.0),
    ("lgpl", "redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[cs]e", 1.0),
    ("agpl", "redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e", 1.0),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public licen[cs]e", 1.0),
    ("gpl", "warranty without even the implied warranty of merchantability or fitness for a particular purpose", 0.9),
    ("gpl-2.0", "licenses for most software are designed to take away your freedom", 1.0),
    ("gpl-3.0", "copyleft licen[cs]e for software and other kinds of works", 1.0),
    ("gpl", "license document but changing it is not allowed", 0.8),
    ("gpl", "copyleft is a general method for making a program or other work free", 0.7),
    ("lgpl-3.0", "incorporates the terms and conditions of version 3 of the gnu general public licen[cs]e", 1.0),
    ("lgpl-2.1", "lesser general public licen[cs]e applies to some specially designated software packages", 1.0),
    ("agpl-3.0", "interacting with it remotely through a computer network if your version supports such interaction", 1.0),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation", 1.0),
    ("gfdl", "invariant sections no front cover texts and no back cover texts", 1.0),
    ("fsf-all-permissive", "copying and distribution of this file with or without modification are permitted in any medium", 1.0),
    ("mpl-1.1", "contents of this file are subject to the mozilla public licen[cs]e version 1 1", 1.0),
    ("npl", "contents of this file are subject to the netscape public licen[cs]e", 1.0),
    ("cddl", "contents of this file are subject to the terms of the common development and distribution licen[cs]e", 1.0),
    ("mpl-2.0", "incompatible with secondary licenses as defined by the mozilla public licen[cs]e", 1.0),
    ("mpl-2.0", "copy of the mpl was not distributed with this file", 1.0),
    ("epl", "accompanying materials are made available under the terms of the eclipse public licen[cs]e", 1.0),
    ("ofl", "reserved font names? [^ ]+", 0.9),
    ("ofl", "font software may be sold by itself", 1.0),
    ("perl", "terms as perl itself", 1.0),
    ("openssl", "developed by the openssl project for use in the openssl toolkit", 1.0),
    ("php", "product includes php software freely available from", 1.0),
    ("ijg", "independent jpeg group", 0.6),
    ("json", "shall be used for good not evil", 1.0),
    ("beerware", "beer in return", 1.0),
    ("vim", "vim is charityware", 1.0),
    ("unlicense", "unencumbered software released into the public domain", 1.0),
    ("unlicense", "dedicate any and all copyright interest in the software to the public domain", 1.0),
    ("cc0", "waived all copyright and related or neighboring rights", 1.0),
    ("cc0", "dedicated the work to the public domain by waiving all", 1.0),
    ("cc", "creative commons corporation is not a law firm", 0.9),
    ("cc", "licensor waives and or agrees not to assert any right or authority to forbid you", 0.9),
    ("cc-by-nc", "noncommercial means not primarily intended for or directed towards commercial advantage", 1.0),
    ("cc-by-sa", "sharealike if you remix transform or build upon the material you must distribute your contributions", 1.0),
    ("cc-by", "attribution you must give appropriate credit provide a link to the licen[cs]e", 0.9),
    ("ogl", "contains public sector information licensed under the open government licen[cs]e", 1.0),
    ("commons-clause", "license does not grant to you the right to sell the software", 1.0),
)

# Permissions added to a license.
EXCEPTIONS = (
    ("classpath-exception", "linking this library statically or dynamically with other modules is making a combined work", 1.0),
    ("classpath-exception", "classpath exception", 0.9),
    ("gcc-exception", "gcc runtime library exception", 1.0),
    ("llvm-exception", "llvm exceptions?", 0.9),
    ("autoconf-exception", "autoconf (?:configure script )?exception", 0.9),
    ("bison-exception", "bison (?:parser )?exception", 0.9),
    ("font-exception", "(?:font|gpl font) (?:embedding )?exception", 0.8),
    ("openssl-exception", "openssl (?:linking )?exception", 0.9),
    ("qt-exception", "qt (?:gpl|lgpl|company gpl) exception", 0.9),
    ("wxwindows-exception", "wxwindows (?:library )?exception", 0.9),
    ("foss-exception", "universal foss exception", 0.9),
    ("linux-syscall-note", "linux syscall note", 1.0),
)

# Licenses named without a version.
TITLES = (
    ("0bsd", "(?:0bsd|zero clause bsd)(?: licen[cs]e)?", 0.9),
    ("bsd-4-clause", "(?:bsd 4 clause|original bsd|4 clause bsd)(?: licen[cs]e)?", 0.9),
    ("bsd-3-clause", "3 clause bsd(?: licen[cs]e)?", 0.9),
    ("bsd-2-clause", "2 clause bsd(?: licen[cs]e)?", 0.9),
    ("wtfpl", "wtfpl", 1.0),
    ("wtfpl", "want to public licen[cs]e", 0.9),
    ("x11", "x11 licen[cs]e", 0.8),
    ("ncsa", "ncsa open source licen[cs]e", 0.9),
    ("postgresql", "postgresql licen[cs]e", 0.8),
    ("php", "php licen[cs]e", 0.8),
    ("ruby", "ruby licen[cs]e", 0.8),
    ("openssl", "openssl licen[cs]e", 0.8),
    ("curl", "curl licen[cs]e", 0.8),
    ("libpng", "libpng licen[cs]e", 0.8),
    ("unicode", "unicode (?:terms of use|licen[cs]e(?: agreement)?)", 0.8),
    ("w3c", "w3c (?:software|document|software and document)(?: notice and)? licen[cs]e", 0.9),
    ("sleepycat", "sleepycat licen[cs]e", 0.8),
    ("zpl", "zope public licen[cs]e", 0.9),
    ("npl", "netscape public licen[cs]e", 0.9),
    ("ipl", "ibm public licen[cs]e", 0.9),
    ("spl", "sun public licen[cs]e", 0.9),
    ("qpl", "q public licen[cs]e", 0.9),
    ("apsl", "apple public source licen[cs]e", 0.9),
    ("ms-pl", "microsoft public licen[cs]e", 0.9),
    ("ms-rl", "microsoft reciprocal licen[cs]e", 0.9),
    ("rpl", "reciprocal public licen[cs]e", 0.9),
    ("upl", "universal permissive licen[cs]e", 0.9),
    ("ecl", "educational community licen[cs]e", 0.9),
    ("blueoak", "blue oak model licen[cs]e", 0.9),
    ("mulan", "mulan (?:permissive software|public) licen[cs]e", 0.9),
    ("cecill", "cecill(?: [abc])?(?: free software)? licen[cs]e", 0.9),
    ("lal", "free art licen[cs]e", 0.8),
    ("opl", "open publication licen[cs]e", 0.9),
    ("ogl", "open government licen[cs]e", 0.9),
    ("odc-by", "open data commons attribution licen[cs]e", 0.9),
    ("pddl", "public domain dedication and licen[cs]e", 0.9),
    ("cdla", "community data licen[cs]e agreement", 0.9),
    ("cern-ohl", "cern open hardware licen[cs]e", 0.9),
    ("tapr-ohl", "tapr open hardware licen[cs]e", 0.9),
    ("solderpad", "solderpad hardware licen[cs]e", 0.9),
    ("nasa", "nasa open source agreement", 0.9),
    ("busl", "business source licen[cs]e", 0.9),
    ("sspl", "server side public licen[cs]e", 0.9),
    ("elastic", "elastic licen[cs]e", 0.8),
    ("polyform", "polyform (?:noncommercial|small business|shield|strict|perimeter|free trial|internal use) licen[cs]e", 0.9),
    ("prosperity", "prosperity public licen[cs]e", 0.9),
    ("hippocratic", "hippocratic licen[cs]e", 0.9),
    ("aladdin", "aladdin free public licen[cs]e", 0.9),
    ("openrail", "(?:responsible ai|openrail|openrail m|open rail m) licen[cs]e", 0.9),
    ("commons-clause", "commons clause", 0.8),
    ("eula", "end user licen[cs]e agreement", 0.8),
    ("commercial", "commercial (?:software )?licen[cs]e agreement", 0.7),
    ("cc", "creative commons licen[cs]e", 0.7),
)

# Notices that reserve rights or refuse liability.
NOTICES = (
    ("no-warranty", "provided as is (?:and )?without (?:any )?(?:express or implied )?warrant(?:y|ies)", 0.7),
    ("no-warranty", "warranty of any kind", 0.6),
    ("no-warranty", "implied warrant(?:y|ies) of merchantability", 0.6),
    ("no-liability", "liable for any (?:direct indirect|special|damages|claim)", 0.6),
    ("proprietary", "(?:unauthorized|unauthorised) (?:copying|reproduction|use|distribution|duplication) (?:[^ ]+ ){0,10}prohibited", 0.8),
    ("proprietary", "(?:proprietary and confidential|confidential and proprietary)", 0.7),
    ("proprietary", "reproduced (?:[^ ]+ ){0,8}without (?:the )?(?:prior |express |written ){1,3}(?:permission|consent)", 0.8),
    ("with-permission", "(?:reprinted|reproduced|republished) (?:with|by) (?:kind )?permission", 0.7),
    ("non-commercial", "(?:non commercial|noncommercial) use only", 0.7),
    ("non-commercial", "(?:personal|educational|academic|research) use only", 0.6),
    ("public-domain", "(?:dedicated|released) (?:in)?to the public domain", 0.9),
    ("public-domain", "public domain", 0.4),
    ("rights-reserved", "all rights reserved", 0.5),
    ("copyright", "copyright (?:c )?(?:19|20)[0-9][0-9]", 0.5),
)
