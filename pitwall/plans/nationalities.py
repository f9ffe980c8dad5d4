"""A nationality lookup with unique keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import title_case

#: Nationalities by the region that the nation, past or present, mainly lies in.
NATIONS = {
    "Europe": """
        Albanian, Andorran, Austrian, Belarusian, Belgian, Bosnian, British, Bulgarian, Croatian, Cypriot, Czech,
        Czechoslovak, Danish, Dutch, East German, English, Estonian, Finnish, French, German, Greek, Hungarian,
        Icelandic, Irish, Italian, Kosovan, Latvian, Liechtensteiner, Lithuanian, Luxembourgish, Macedonian, Maltese,
        Moldovan, Monegasque, Montenegrin, Northern Irish, Norwegian, Polish, Portuguese, Romanian, Russian,
        Sammarinese, Scottish, Serbian, Slovak, Slovenian, Soviet, Spanish, Swedish, Swiss, Ukrainian, Welsh,
        West German, Yugoslav""",
    "North America": """
        American, Bahamian, Barbadian, Belizean, Bermudian, Canadian, Costa Rican, Cuban, Dominican, Grenadian,
        Guatemalan, Haitian, Honduran, Jamaican, Mexican, Nicaraguan, Panamanian, Puerto Rican, Salvadoran,
        Trinidadian""",
    "South America": """
        Argentine, Argentinian, Bolivian, Brazilian, Chilean, Colombian, Ecuadorian, Guyanese, Paraguayan, Peruvian,
        Surinamese, Uruguayan, Venezuelan""",
    "Asia": """
        Afghan, Armenian, Azerbaijani, Bahraini, Bangladeshi, Bhutanese, Bruneian, Burmese, Cambodian, Chinese,
        Emirati, Filipino, Georgian, Hong Konger, Indian, Indonesian, Iranian, Iraqi, Israeli, Japanese, Jordanian,
        Kazakh, Korean, Kuwaiti, Kyrgyz, Laotian, Lebanese, Malaysian, Maldivian, Mongolian, Nepalese, North Korean,
        Omani, Pakistani, Palestinian, Qatari, Saudi, Singapore, Singaporean, South Korean, Sri Lankan, Syrian,
        Taiwanese, Tajik, Thai, Turkish, Turkmen, Uzbek, Vietnamese, Yemeni""",
    "Oceania": "Australian, Fijian, New Zealand, New Zealander, Papua New Guinean, Samoan, Tongan",
    "Africa": """
        Algerian, Angolan, Beninese, Botswanan, Burundian, Cameroonian, Chadian, Congolese, Egypt, Egyptian, Eritrean,
        Ethiopian, Gabonese, Gambian, Ghanaian, Guinean, Ivorian, Kenyan, Liberian, Libyan, Malagasy, Malawian,
        Malian, Mauritanian, Mauritian, Moroccan, Mozambican, Namibian, Nigerian, Rhodesian, Rwandan, Senegalese,
        Somali, South African, Sudanese, Swazi, Tanzanian, Togolese, Tunisian, Ugandan, Zambian, Zimbabwean""",
}


def unique_lookup(lookup: DataFrame, *people: DataFrame) -> DataFrame:
    """One row per nationality found in any of the tables, with its region.

    The lookup's region counts if it gives exactly one; otherwise ``NATIONS``
    decides, which has none for a word that names no nation. Spaces around a
    nationality and its case don't matter.
    """
    named = [df.select("nationality", F.lit(None).cast("string").alias("region")) for df in people]
    found = reduce(DataFrame.unionByName, named, lookup.select("nationality", "region"))
    found = found.select(title_case(F.trim("nationality")).alias("nationality"), "region").where("nationality <> ''")
    regions = found.groupBy("nationality").agg(F.min("region").alias("_least"), F.max("region").alias("_greatest"))
    by_name = F.coalesce(
        *[
            F.when(F.col("nationality").isin([name.strip() for name in names.split(",")]), F.lit(region))
            for region, names in NATIONS.items()
        ]
    )
    given = F.when(F.col("_least") == F.col("_greatest"), F.col("_least"))
    return regions.select("nationality", F.coalesce(given, by_name).alias("region"))
