"""One code for each language that is written with a two-letter or three-letter code or by its English name."""

from __future__ import annotations

# The code in use, then the other codes and names of the same language.
_SAME = """
aa aar afar; ab abk abkhazian abkhaz; ae ave avestan; af afr afrikaans; ak aka akan; am amh amharic; an arg aragonese;
ar ara arb arabic; as asm assamese; av ava avaric avar; ay aym aymara; az aze azerbaijani azeri; ba bak bashkir;
be bel belarusian; bg bul bulgarian; bi bis bislama; bm bam bambara; bn ben bengali bangla; bo bod tib tibetan;
br bre breton; bs bos bosnian; ca cat catalan valencian; ce che chechen; ch cha chamorro; co cos corsican; cr cre cree;
cs ces cze czech; cu chu church_slavic; cv chv chuvash; cy cym wel welsh; da dan danish; de deu ger german;
dv div dhivehi divehi maldivian; dz dzo dzongkha; ee ewe; el ell gre greek modern_greek; en eng english; eo epo esperanto;
es spa spanish castilian; et est ekk estonian; eu eus baq basque; fa fas per pes persian farsi; ff ful fulah fula;
fi fin finnish; fj fij fijian; fo fao faroese; fr fra fre french; fy fry western_frisian frisian; ga gle irish;
gd gla scottish_gaelic gaelic; gl glg galician; gn grn guarani; gu guj gujarati; gv glv manx; ha hau hausa; he iw heb hebrew;
hi hin hindi; ho hmo hiri_motu; hr hrv scr croatian; ht hat haitian haitian_creole; hu hun hungarian; hy hye arm armenian;
hz her herero; ia ina interlingua; id in ind indonesian; ie ile interlingue; ig ibo igbo; ii iii sichuan_yi nuosu;
ik ipk inupiaq; io ido; is isl ice icelandic; it ita italian; iu iku inuktitut; ja jpn japanese; jv jw jav javanese;
ka kat geo georgian; kg kon kongo; ki kik kikuyu gikuyu; kj kua kuanyama; kk kaz kazakh; kl kal kalaallisut greenlandic;
km khm khmer central_khmer cambodian; kn kan kannada; ko kor korean; kr kau kanuri; ks kas kashmiri; ku kur kurdish;
kv kom komi; kw cor cornish; ky kir kyrgyz kirghiz; la lat latin; lb ltz luxembourgish; lg lug ganda luganda;
li lim limburgish limburgan; ln lin lingala; lo lao; lt lit lithuanian; lu lub luba-katanga; lv lav lvs latvian;
mg mlg malagasy; mh mah marshallese; mi mri mao maori māori; mk mkd mac macedonian; ml mal malayalam; mn mon mongolian;
mr mar marathi; ms msa may zsm malay; mt mlt maltese; my mya bur burmese; na nau nauru nauruan;
nb nob norwegian_bokmål norwegian_bokmal bokmål bokmal; nd nde north_ndebele; ne nep npi nepali; ng ndo ndonga;
nl nld dut dutch flemish; nn nno norwegian_nynorsk nynorsk; no nor norwegian; nr nbl south_ndebele; nv nav navajo navaho;
ny nya chichewa chewa nyanja; oc oci occitan; oj oji ojibwa ojibwe; om orm oromo; or ori ory odia oriya; os oss ossetian ossetic;
pa pan punjabi panjabi; pi pli pali; pl pol polish; ps pus pashto pushto; pt por portuguese; qu que quechua; rm roh romansh;
rn run rundi kirundi; ro mo ron rum mol romanian moldavian moldovan; ru rus russian; rw kin kinyarwanda; sa san sanskrit;
sc srd sardinian; sd snd sindhi; se sme northern_sami; sg sag sango; si sin sinhala sinhalese; sk slk slo slovak;
sl slv slovenian slovene; sm smo samoan; sn sna shona; so som somali; sq sqi alb albanian; sr srp scc serbian; ss ssw swati swazi;
st sot southern_sotho sesotho; su sun sundanese; sv swe swedish; sw swa swh swahili; ta tam tamil; te tel telugu; tg tgk tajik;
th tha thai; ti tir tigrinya; tk tuk turkmen; tl tgl tagalog; tn tsn tswana setswana; to ton tongan tonga; tr tur turkish;
ts tso tsonga; tt tat tatar; tw twi; ty tah tahitian; ug uig uyghur uighur; uk ukr ukrainian; ur urd urdu; uz uzb uzbek;
ve ven venda; vi vie vietnamese; vo vol volapük volapuk; wa wln walloon; wo wol wolof; xh xho xhosa; yi ji yid yiddish;
yo yor yoruba; za zha zhuang; zh zho chi cmn chinese mandarin mandarin_chinese; zu zul zulu;
fil filipino pilipino; ceb cebuano; yue cantonese; haw hawaiian; sco scots; hmn hmong; war waray; ast asturian; arz egyptian_arabic;
ckb central_kurdish sorani; nds low_german low_saxon; als alemannic; scn sicilian; vec venetian; ilo ilocano iloko; tpi tok_pisin
"""
#: The code for every other way to write a language.
CODES = {other.replace("_", " "): code for code, *others in map(str.split, _SAME.split(";")) for other in others}
#: Codes that say that a text is in no language, in several, or in one that is not known.
NO_LANGUAGE = ("und", "mul", "mis", "zxx")
