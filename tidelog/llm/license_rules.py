"""Signature rules for licenses.

A rule is one line: priority, label, stems, pattern.  Its pattern is a regular
expression over a text's words, which are lower-cased and divided by single
blanks, without any other marks: "GPL-3.0" reads ``gpl 3 0``.  It is only tried on
texts in which every one of its stems (joined by ``+``) begins a word.

Priority 3 is for full names with a version and for sentences of the license
texts themselves, 2 for short names and addresses, 1 for hints.  Of rules with
the same priority the earlier one comes first.
"""

RULES = r"""
3 mit             licen+mit         (?:released |licensed |distributed |available |provided )?under (?:the )?(?:terms of )?(?:the )?mit(?: x11| expat)? licen[cs]e
3 mit             permission+charge permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
3 mit             spdx+mit          spdx licen[cs]e identifier mit
2 mit             licen+mit         mit licen[cs]ed?
2 mit             licen+mit         licen[cs]e mit
2 mit             licen+mit         the mit x11 licen[cs]e
2 mit             opensource+mit    opensource org licenses mit(?: license)?(?: php| html)?
2 mit             expat             expat licen[cs]e
3 mit-0           licen+mit         mit no attribution(?: licen[cs]e)?
3 mit-0           spdx+mit          spdx licen[cs]e identifier mit 0
3 x11             licen+x11         (?:the )?x11 licen[cs]e
3 x11             consortium        x consortium be liable for any claim damages or other liability
3 isc             licen+isc         (?:under )?(?:the )?isc licen[cs]e
3 isc             permission+fee    permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
3 isc             spdx+isc          spdx licen[cs]e identifier isc
3 0bsd            bsd               (?:bsd zero clause|zero clause bsd)(?: licen[cs]e)?
3 0bsd            0bsd              0bsd(?: licen[cs]e)?
3 0bsd            permission+fee    permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted the software is provided as is
3 0bsd            spdx+0bsd         spdx licen[cs]e identifier 0bsd
3 bsd-2           bsd               (?:the )?(?:simplified|freebsd|2 clause|two clause) bsd(?: style)? licen[cs]e
3 bsd-2           bsd               bsd 2 clause(?: simplified| freebsd)?(?: licen[cs]e)?
3 bsd-2           spdx+bsd          spdx licen[cs]e identifier bsd 2 clause
3 bsd-3           bsd               (?:the )?(?:new|modified|revised|3 clause|three clause) bsd(?: style)? licen[cs]e
3 bsd-3           bsd               bsd 3 clause(?: new| revised)?(?: licen[cs]e)?
3 bsd-3           neither+endorse   neither the name of .{1,120} nor the names of (?:its|any|other|the) (?:other )?contributors may be used to endorse or promote products
3 bsd-3           spdx+bsd          spdx licen[cs]e identifier bsd 3 clause
3 bsd-4           bsd               (?:the )?(?:original|old|4 clause|four clause) bsd(?: style)? licen[cs]e
3 bsd-4           bsd               bsd 4 clause(?: original| old)?(?: licen[cs]e)?
3 bsd-4           advertising+acknowledg all advertising materials mentioning features or use of this software must display the following acknowledge?ment
3 bsd-4           spdx+bsd          spdx licen[cs]e identifier bsd 4 clause
2 bsd             licen+bsd         (?:under )?(?:a |the )?bsd(?: style| type| like)? licen[cs]e
2 bsd             licen+bsd         bsd licensed
2 bsd             redistribut+retain redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
1 bsd             redistribut+binary redistribution and use in source and binary forms with or without modification are permitted
3 apache-2        apache            (?:under )?(?:the )?apache(?: software)? licen[cs]e(?: version| ver| v)? ?2(?: 0)?
3 apache-2        apache            apache 2(?: 0)?(?: licen[cs]ed?)?
3 apache-2        apache            apache org licenses license 2 0(?: txt| html)?
3 apache-2        spdx+apache       spdx licen[cs]e identifier apache 2 0
2 apache-2        apache            asl ?2(?: 0)? apache
2 apache-2        licen+compliance  you may not use this file except in compliance with the license you may obtain a copy of the license at
3 apache-1        apache            (?:the )?apache(?: software)? licen[cs]e(?: version| v)? ?1 [01]
3 apache-1        apache            this product includes software developed by the apache (?:software foundation|group)
3 apache-1        spdx+apache       spdx licen[cs]e identifier apache 1 [01]
2 apache          apache            apache(?: software)? licen[cs]ed?
3 agpl-3          affero            gnu affero general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3(?: 0)?
3 agpl-3          agpl              agpl ?v?3(?: 0)?(?: only| or later| plus)?
3 agpl-3          spdx+agpl         spdx licen[cs]e identifier agpl 3 0(?: only| or later)?
3 agpl-1          affero            affero general public licen[cs]e(?: version| v)? ?1(?: 0)?
2 agpl            affero            (?:gnu )?affero (?:general public licen[cs]e|gpl)
2 agpl            agpl              agpl(?: licen[cs]ed?)?
3 lgpl-3          lesser            gnu lesser general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3(?: 0)?
3 lgpl-3          lgpl              lgpl ?v?3(?: 0)?(?: only| or later| plus)?
3 lgpl-3          spdx+lgpl         spdx licen[cs]e identifier lgpl 3 0(?: only| or later)?
3 lgpl-2.1        lesser            gnu lesser general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?2 1
3 lgpl-2.1        lgpl              lgpl ?v?2 1(?: only| or later| plus)?
3 lgpl-2.1        spdx+lgpl         spdx licen[cs]e identifier lgpl 2 1(?: only| or later)?
3 lgpl-2          library+gnu       gnu library general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?2(?: 0)?
3 lgpl-2          lgpl              lgpl ?v?2(?: 0)?(?: only| or later| plus)?
3 lgpl-2          spdx+lgpl         spdx licen[cs]e identifier lgpl 2 0(?: only| or later)?
2 lgpl            lesser            (?:gnu )?lesser (?:general public licen[cs]e|gpl)
2 lgpl            library+gnu       gnu library (?:general public licen[cs]e|gpl)
2 lgpl            lgpl              lgpl(?: licen[cs]ed?)?
3 gpl-3           gnu               gnu general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3(?: 0)?(?: of the license)?(?: or at your option any later version)?
3 gpl-3           gpl               gpl ?v?3(?: 0)?(?: only| or later| plus)?
3 gpl-3           gpl               gpl(?: licen[cs]e)? version 3(?: 0)?
3 gpl-3           gplv3             gplv3(?: only| or later| plus)?
3 gpl-3           spdx+gpl          spdx licen[cs]e identifier gpl 3 0(?: only| or later)?
2 gpl-3           gnu               gnu org licenses gpl 3 0(?: html| txt| en html)?
3 gpl-2           gnu               gnu general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?2(?: 0)?(?: of the license)?(?: or at your option any later version)?
3 gpl-2           gpl               gpl ?v?2(?: 0)?(?: only| or later| plus)?
3 gpl-2           gpl               gpl(?: licen[cs]e)? version 2(?: 0)?
3 gpl-2           gplv2             gplv2(?: only| or later| plus)?
3 gpl-2           spdx+gpl          spdx licen[cs]e identifier gpl 2 0(?: only| or later)?
2 gpl-2           gnu               gnu org licenses (?:old licenses )?gpl 2 0(?: html| txt| en html)?
3 gpl-1           gnu               gnu general public licen[cs]e(?: version| v)? ?1(?: 0)?
3 gpl-1           gpl               gpl ?v?1(?: 0)?(?: only| or later| plus)?
2 gpl             gnu               gnu (?:general public licen[cs]e|gpl)
2 gpl             gpl               (?:under )?(?:the )?gpl licen[cs]ed?
1 gpl             gnu               free software you can redistribute it and or modify it under the terms of the gnu
1 gpl             gnu               you should have received a copy of the gnu .{1,40}licen[cs]e along with this
1 gpl             gpl               under (?:the )?(?:terms of )?(?:the )?gpl
3 gfdl-1.3        gnu+documentation gnu free documentation licen[cs]e(?: version| v)? ?1 3
3 gfdl-1.2        gnu+documentation gnu free documentation licen[cs]e(?: version| v)? ?1 2
3 gfdl-1.1        gnu+documentation gnu free documentation licen[cs]e(?: version| v)? ?1 1
2 gfdl            gnu+documentation gnu free documentation licen[cs]e
2 gfdl            gfdl              gfdl(?: licen[cs]ed?)?
1 gfdl            invariant         with no invariant sections no front cover texts and no back cover texts
3 mpl-2           mozilla           mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?
3 mpl-2           mpl               mpl ?v?2(?: 0)?
3 mpl-2           spdx+mpl          spdx licen[cs]e identifier mpl 2 0
3 mpl-2           mozilla           this source code form is subject to the terms of the mozilla public license v 2 0
3 mpl-1.1         mozilla           mozilla public licen[cs]e(?: version| v)? ?1 1
3 mpl-1.1         mpl               mpl ?v?1 1
3 mpl-1           mozilla           mozilla public licen[cs]e(?: version| v)? ?1 0
2 mpl             mozilla           mozilla public licen[cs]e
2 mpl             mpl               mpl licen[cs]ed?
3 epl-2           eclipse           eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?
3 epl-2           epl               epl ?v?2(?: 0)?
3 epl-1           eclipse           eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?
3 epl-1           epl               epl ?v?1(?: 0)?
2 epl             eclipse           eclipse public licen[cs]e
2 edl             eclipse           eclipse distribution licen[cs]e(?: version| v)?(?: ?1(?: 0)?)?
3 cddl-1.1        cddl              cddl ?v?1 1
3 cddl-1          cddl              cddl ?v?1 0
3 cddl-1.1        development+distribution common development and distribution licen[cs]e(?: cddl)?(?: version| v)? ?1 1
3 cddl-1          development+distribution common development and distribution licen[cs]e(?: cddl)?(?: version| v)? ?1 0
2 cddl            development+distribution common development and distribution licen[cs]e
2 cddl            cddl              cddl(?: licen[cs]ed?)?
3 cpl-1           licen+common      common public licen[cs]e(?: version| v)? ?1(?: 0)?
2 cpl             licen+common      common public licen[cs]e
3 cpal-1          licen+attribution common public attribution licen[cs]e(?: version| v)?(?: ?1(?: 0)?)?
3 ipl-1           ibm               ibm public licen[cs]e(?: version| v)?(?: ?1(?: 0)?)?
3 eupl-1.2        eupl              eupl ?v?1 2
3 eupl-1.1        eupl              eupl ?v?1 1
3 eupl-1.2        european+union    european union public licen[cs]e(?: eupl)?(?: version| v)? ?1 2
3 eupl-1.1        european+union    european union public licen[cs]e(?: eupl)?(?: version| v)? ?1 1
2 eupl            european+union    european union public licen[cs]e
2 eupl            eupl              eupl(?: licen[cs]ed?)?
3 cecill-2.1      cecill            cecill(?: free software license agreement)?(?: version| v)? ?2 1
3 cecill-b        cecill            cecill b
3 cecill-c        cecill            cecill c
2 cecill          cecill            cecill(?: licen[cs]e)?
3 artistic-2      artistic          artistic licen[cs]e(?: version| v)? ?2(?: 0)?
3 artistic-1      artistic          artistic licen[cs]e(?: version| v)? ?1(?: 0)?
2 artistic        artistic          (?:the )?(?:clarified |perl )?artistic licen[cs]e
2 perl            perl              under the same terms as perl(?: itself)?
3 afl-3           licen+academic    academic free licen[cs]e(?: version| v)? ?3(?: 0)?
3 afl-2.1         licen+academic    academic free licen[cs]e(?: version| v)? ?2 1
2 afl             licen+academic    academic free licen[cs]e
3 osl-3           licen+open        open software licen[cs]e(?: version| v)? ?3(?: 0)?
2 osl             licen+open        open software licen[cs]e
3 bsl-1           boost             boost software licen[cs]e(?: version| v)?(?: ?1(?: 0)?)?
3 bsl-1           spdx+bsl          spdx licen[cs]e identifier bsl 1 0
2 bsl-1           boost             boost org license 1 0(?: txt)?
3 busl-1.1        business          business source licen[cs]e(?: version| v)?(?: ?1 1)?
3 busl-1.1        spdx+busl         spdx licen[cs]e identifier busl 1 1
3 sspl-1          server+side       server side public licen[cs]e(?: version| v)?(?: ?1)?
2 sspl-1          sspl              sspl(?: ?v?1)?
3 elastic-2       elastic           elastic licen[cs]e(?: version| v)? ?2(?: 0)?
2 elastic         elastic           elastic licen[cs]e
3 commons-clause  clause            commons clause(?: licen[cs]e)?(?: condition)?
3 polyform-nc     polyform          polyform noncommercial licen[cs]e(?: 1 0 0)?
3 polyform-sb     polyform          polyform small business licen[cs]e(?: 1 0 0)?
3 unlicense       unencumbered      this is free and unencumbered software released into the public domain
3 unlicense       unlicense         (?:the )?unlicense
3 wtfpl           wtfpl             wtfpl(?: version| v)?(?: ?2)?
3 wtfpl           fuck              do what the fuck you want to public licen[cs]e
3 zlib            zlib              (?:the )?zlib(?: libpng)? licen[cs]e
3 zlib            misrepresent      the origin of this software must not be misrepresented you must not claim that you wrote the original software
3 zlib            spdx+zlib         spdx licen[cs]e identifier zlib
3 libpng          libpng            libpng licen[cs]e(?: version| v)?(?: ?2)?
3 openssl         openssl           openssl licen[cs]e
3 openssl         openssl           this product includes software developed by the openssl project
3 ssleay          eric+cryptographic this product includes cryptographic software written by eric young
3 php-3           php               php licen[cs]e(?: version| v)? ?3(?: 0| 01)?
2 php             php               php licen[cs]e
3 python-2        python            (?:python software foundation|psf) licen[cs]e(?: agreement)?(?: version| v)?(?: ?2)?
2 python-2        python            python licen[cs]e
3 ruby            ruby              ruby licen[cs]e
2 ruby            ruby              under the same (?:terms|license) as ruby
3 postgresql      postgresql        postgresql licen[cs]e
3 ncsa            ncsa              (?:university of illinois )?ncsa open source licen[cs]e
3 w3c             w3c               w3c software (?:notice and |and document )?licen[cs]e
3 unicode         unicode           unicode (?:license agreement|inc license|dfs 2016|terms of use)
3 icu             icu               icu licen[cs]e
3 curl            curl              curl licen[cs]e
3 vim             vim               vim licen[cs]e
3 tcl             tcl               tcl tk licen[cs]e
3 beerware        beer              (?:the )?beer ?ware licen[cs]e
3 beerware        beer              if we meet some day and you think this stuff is worth it you can buy me a beer
3 json            evil              the software shall be used for good not evil
3 ms-pl           microsoft         microsoft public licen[cs]e
3 ms-rl           microsoft         microsoft reciprocal licen[cs]e
2 ms-pl           spdx+ms           spdx licen[cs]e identifier ms pl
3 ofl-1.1         sil               sil open font licen[cs]e(?: version| v)?(?: ?1 1)?
2 ofl-1.1         ofl               ofl ?v?1 1
3 ofl-1           sil               sil open font licen[cs]e(?: version| v)? ?1 0
3 bitstream-vera  bitstream         bitstream vera fonts? (?:copyright|license)
3 ubuntu-font     ubuntu            ubuntu font licen[cs]e(?: version| v)?(?: ?1 0)?
3 cc0-1           cc0               cc0(?: 1 0)?(?: universal)?(?: licen[cs]e| public domain dedication)?
3 cc0-1           creative+zero     creative commons zero(?: v?1 0)?(?: universal)?
2 cc0-1           creative+zero     creativecommons org publicdomain zero 1 0
3 cc-by-nc-sa     cc                cc by nc sa(?: [1-4] [05])?
3 cc-by-nc-nd     cc                cc by nc nd(?: [1-4] [05])?
3 cc-by-nc        cc                cc by nc(?: [1-4] [05])?
3 cc-by-sa        cc                cc by sa(?: [1-4] [05])?
3 cc-by-nd        cc                cc by nd(?: [1-4] [05])?
3 cc-by           cc                cc by(?: [1-4] [05])?
3 cc-by-nc-sa     creative          creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?
3 cc-by-nc-nd     creative          creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?
3 cc-by-nc        creative          creative commons attribution non ?commercial(?: [1-4] [05])?
3 cc-by-sa        creative          creative commons attribution share ?alike(?: [1-4] [05])?
3 cc-by-nd        creative          creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?
3 cc-by           creative          creative commons attribution(?: [1-4] [05])?
3 cc-by-nc-sa     creative          creativecommons org licenses by nc sa(?: [1-4] [05])?
3 cc-by-nc-nd     creative          creativecommons org licenses by nc nd(?: [1-4] [05])?
3 cc-by-nc        creative          creativecommons org licenses by nc(?: [1-4] [05])?
3 cc-by-sa        creative          creativecommons org licenses by sa(?: [1-4] [05])?
3 cc-by-nd        creative          creativecommons org licenses by nd(?: [1-4] [05])?
3 cc-by           creative          creativecommons org licenses by(?: [1-4] [05])?
2 cc              creative          (?:a |the )?creative commons(?: public)? licen[cs]e
3 odbl-1          database          open (?:data commons open )?database licen[cs]e(?: odbl)?(?: v?1 0)?
3 odbl-1          odbl              odbl(?: ?v?1 0)?
3 odc-by-1        odc               odc by(?: ?v?1 0)?
3 odc-by-1        open+commons      open data commons attribution licen[cs]e(?: v?1 0)?
3 pddl-1          pddl              pddl(?: ?v?1 0)?
3 pddl-1          open+dedication   open data commons public domain dedication(?: and)? licen[cs]e
3 cdla-permissive cdla              cdla permissive(?: ?[12] 0)?
3 cdla-sharing    cdla              cdla sharing(?: ?1 0)?
3 ogl-3           government        open government licen[cs]e(?: for public sector information)?(?: version| v)? ?3(?: 0)?
2 ogl             government        open government licen[cs]e
3 etalab-2        etalab            (?:etalab )?(?:licence ouverte|open licence)(?: etalab)?(?: 2 0)?
3 dl-de-by-2      datenlizenz       datenlizenz deutschland namensnennung(?: version)?(?: 2 0)?
3 dl-de-zero-2    datenlizenz       datenlizenz deutschland zero(?: version)?(?: 2 0)?
3 openrail-m      openrail          (?:creativeml |bigscience |bigcode )?openrail(?: \+\+)?(?: m)?(?: licen[cs]e)?
3 rail            responsible       responsible ai licen[cs]e
2 gust-font       gust              gust font licen[cs]e
3 lppl-1.3        latex             latex project public licen[cs]e(?: version| v)?(?: ?1 3[abc]?)?
3 lppl-1.3        lppl              lppl(?: ?v?1 3[abc]?)?
3 qpl-1           qpl               (?:the )?q public licen[cs]e|qpl(?: ?v?1 0)?
3 sleepycat       sleepycat         sleepycat licen[cs]e
3 spl-1           licen+sun         sun public licen[cs]e(?: version| v)?(?: ?1 0)?
3 apsl-2          licen+apple       apple public source licen[cs]e(?: version| v)?(?: ?2(?: 0)?)?
3 npl-1.1         netscape          netscape public licen[cs]e(?: version| v)?(?: ?1 [01])?
3 rpl-1.5         reciprocal        reciprocal public licen[cs]e(?: ?1 5)?
3 upl-1           licen+universal   universal permissive licen[cs]e(?: upl)?(?: version| v)?(?: ?1 0)?
3 ecl-2           educational       educational community licen[cs]e(?: version| v)?(?: ?2 0)?
3 mulan-2         mulan             mulan (?:permissive software license|psl)(?: ?v?2)?
3 blueoak-1       oak               blue oak model licen[cs]e(?: 1 0 0)?
3 hippocratic     hippocratic       hippocratic licen[cs]e(?: ?[123] [0-9])?
3 public-domain   domain            (?:released|dedicated|placed|put|is|are) (?:in|to|into) the public domain
2 public-domain   domain            public domain dedication
2 public-domain   domaine           domaine public
2 public-domain   gemeinfrei        gemeinfrei(?:e|es|er)?
2 public-domain   dominio           dominio público
1 public-domain   disclaim          the authors? (?:hereby )?disclaims? copyright to this
1 proprietary     proprietary       proprietary and confidential
1 proprietary     unauthori         unauthori[sz]ed (?:copying|reproduction|distribution|use) of this .{1,40}(?:is )?(?:strictly )?prohibited
1 proprietary     reserved          all rights reserved
1 proprietary     alle+vorbehalten  alle rechte vorbehalten
1 proprietary     droits+réservés   tous droits réservés
1 proprietary     derechos          todos los derechos reservados
"""
