"""Plain-Python statement of the reply checks and the labelling decision."""

from __future__ import annotations

import json

from pydantic import BaseModel, ConfigDict, Field, ValidationError


class Answer(BaseModel):
    model_config = ConfigDict(extra="forbid")
    sensitivity: str
    category: str
    risk_score: int = Field(ge=0, le=100)
    confidence: float = Field(ge=0.0, le=1.0)
    rationale: str


def check(response, levels, categories):
    """(error, answer) for one reply; error None when valid."""
    try:
        data = json.loads(response)
    except (ValueError, TypeError):
        return "invalid_json", None
    try:
        a = Answer.model_validate(data)
    except ValidationError:
        return "schema", None
    if a.sensitivity not in levels:
        return "level", None
    if a.category not in categories:
        return "category", None
    return None, a


def decide(r1, r2, levels, threshold=0.55):
    """Expected result fields for a sample from its replies (dicts or None)."""
    d = r2 if (r1 is not None and r1["call_error"] is None and r1["error"] is not None) else r1
    if d is None:
        return {"call_error": "missing_reply", "sensitivity": None, "needs_review": None,
                "error": None}
    if d["call_error"] is not None:
        return {"call_error": d["call_error"], "sensitivity": None, "needs_review": None,
                "error": None}
    if d["error"] is None:
        a = d["answer"]
        return {"call_error": None, "sensitivity": a.sensitivity, "category": a.category,
                "risk_score": a.risk_score, "confidence": a.confidence,
                "rationale": a.rationale, "needs_review": a.confidence < threshold,
                "error": None}
    return {"call_error": None, "sensitivity": levels[-1], "category": "OTHER",
            "risk_score": 100, "confidence": 0.0, "needs_review": True, "error": d["error"]}
