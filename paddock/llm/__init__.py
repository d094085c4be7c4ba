"""Operations for preparing language-model training data at scale.

Each module is one operation over a DataFrame of documents or vectors;
:mod:`paddock.llm.queries` applies them to whole tables.  Nothing outside this
package imports it.
"""
