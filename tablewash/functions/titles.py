"""Title normalisation for matching records across sources."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, pandas_udf

from tablewash.functions.patterns import replace_all


def title_key(title: Column) -> Column:
    """Build a lowercase, NFC-normalised join key from the title's letters and digits; null if none.

    One trailing parenthesised suffix, as in 'Solaris (1972 film)', is removed.
    """

    # Spark has no Unicode normalisation. The UDF is defined locally so it is serialised with the task.
    @pandas_udf("string")
    def normalise_and_lowercase(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC").str.lower()

    base_title = replace_all(normalise_and_lowercase(title), r"\([^()]*\)\s*\z", "")
    return nullif(replace_all(base_title, r"[^\p{L}\d]+", ""), lit(""))
