import os
import re

PLANS_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "featuremill", "plans")


def plan_sql(name: str) -> str:
    """A statement of the library with the statements it names in {{...}} put in.

    `{{name of table}}` reads `table` in place of the transaction feed.
    """
    with open(os.path.join(PLANS_DIR, name)) as f:
        text = f.read()

    def fill(match: re.Match) -> str:
        inner, _, table = match[1].partition(" of ")
        statement = plan_sql(f"{inner}.sql")
        return "\n" + (statement.replace("bank_transactions", table) if table else statement)

    return re.sub(r"\{\{(.+?)\}\}", fill, text)


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}
