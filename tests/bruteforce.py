"""Plain-Python versions of the jobs, one row at a time, used to check the Spark results."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import hmac
import json
import re

import duckdb

KEY = "throwaway-signing-key-0001"


def rows(base_dir: str, table: str) -> list[dict]:
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{base_dir}/{table}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def b64url(s: str) -> bytes | None:
    if not re.fullmatch(r"[A-Za-z0-9_-]*", s) or len(s) % 4 == 1:
        return None
    try:
        return base64.urlsafe_b64decode(s + "=" * (-len(s) % 4))
    except Exception:
        return None


def audit(token: str | None, at: dt.datetime, expected: str = "access") -> tuple[str, int | None]:
    if token is None:
        return "malformed", None
    parts = token.split(".")
    if len(parts) != 3:
        return "malformed", None
    raw = [b64url(p) for p in parts]
    try:
        header, payload = json.loads(raw[0].decode()), json.loads(raw[1].decode())
        assert isinstance(header, dict) and isinstance(payload, dict) and raw[2] is not None
    except Exception:
        return "malformed", None
    if header.get("alg") != "HS256":
        return "bad_algorithm", None
    mac = hmac.new(KEY.encode(), f"{parts[0]}.{parts[1]}".encode(), hashlib.sha256).digest()
    if mac != raw[2]:
        return "bad_signature", None
    now = int((at - dt.datetime(1970, 1, 1)).total_seconds() // 1)
    if isinstance(payload.get("iat"), int) and payload["iat"] > now:
        return "not_yet_valid", None
    if isinstance(payload.get("exp"), int) and payload["exp"] <= now:
        return "expired", None
    if payload.get("type") != expected:
        return "wrong_type", None
    sub = payload.get("sub")
    if not isinstance(sub, str) or not re.fullmatch(r"[+-]?[0-9]+", sub) or int(sub) == 0:
        return "bad_subject", None
    return "ok", int(sub)


def effective(base_dir: str) -> set[tuple[int, str, str]]:
    roles = {r["id"] for r in rows(base_dir, "roles")}
    perms = {p["id"]: (p["resource"], p["action"]) for p in rows(base_dir, "permissions")}
    links: dict[int, set[int]] = {}
    for rp in rows(base_dir, "role_permissions"):
        links.setdefault(rp["role_id"], set()).add(rp["permission_id"])
    held = set()
    for ur in rows(base_dir, "user_roles"):
        if ur["role_id"] in roles:
            for pid in links.get(ur["role_id"], ()):
                if pid in perms:
                    held.add((ur["user_id"], *perms[pid]))
    for up in rows(base_dir, "user_permissions"):
        if up["permission_id"] in perms:
            held.add((up["user_id"], *perms[up["permission_id"]]))
    return held


def authorize(base_dir: str) -> dict[int, tuple[int, str, int | None]]:
    held = effective(base_dir)
    admin_roles = {r["id"] for r in rows(base_dir, "roles") if r["name"].lower() == "admin"}
    admins = {ur["user_id"] for ur in rows(base_dir, "user_roles") if ur["role_id"] in admin_roles}
    users = {u["id"]: u for u in rows(base_dir, "users")}
    live: dict[str, list] = {}
    for s in rows(base_dir, "sessions"):
        if s["is_valid"] is True:
            live.setdefault(s["token_hash"], []).append(s["expires_at"])
    out = {}
    for r in rows(base_dir, "access_requests"):
        if r["request_id"] in out:
            continue
        h, t = r["authorization"], r["ts"]
        if not h:
            out[r["request_id"]] = (401, "missing_header", None)
            continue
        if not h.startswith("Bearer "):
            out[r["request_id"]] = (401, "bad_scheme", None)
            continue
        token = h.split(" ")[1]
        verdict, uid = audit(token, t)
        if verdict != "ok":
            out[r["request_id"]] = (401, "invalid_token", None)
        elif not any(e > t for e in live.get(hashlib.sha256(token.encode()).hexdigest(), [])):
            out[r["request_id"]] = (401, "session_invalid", uid)
        elif uid not in users:
            out[r["request_id"]] = (401, "user_not_found", uid)
        elif users[uid]["is_active"] is not True:
            out[r["request_id"]] = (401, "user_inactive", uid)
        else:
            if r["gate"] == "permission":
                ok = (uid, r["resource"], r["action"]) in held
            elif r["gate"] == "admin":
                ok = uid in admins
            else:
                ok = False
            out[r["request_id"]] = (200, "ok", uid) if ok else (403, "forbidden", uid)
    return out


def _account(users, cmd):
    if cmd["user_id"] is not None:
        return cmd["user_id"] if cmd["user_id"] in users else None
    ids = [u for u, row in users.items() if row["email"] == cmd["email"] and cmd["email"] is not None]
    return min(ids) if ids else None


def membership(base_dir: str):
    users = {u["id"]: u for u in rows(base_dir, "users")}
    roles = {r["id"]: r for r in rows(base_dir, "roles")}
    held = {(m["user_id"], m["role_id"]): m["assigned_at"] for m in rows(base_dir, "user_roles")}
    out = {}
    cmds = sorted((c for c in rows(base_dir, "admin_commands") if c["kind"] in ("assign_role", "revoke_role")),
                  key=lambda c: c["seq"])
    for c in cmds:
        uid = _account(users, c)
        if c["role_id"] is not None:
            rid = c["role_id"] if c["role_id"] in roles else None
        else:
            names = [i for i, r in roles.items() if r["name"] == c["role_name"]]
            rid = min(names) if names else None
        if uid is None:
            out[c["seq"]] = (404, "user_not_found", None, rid)
            continue
        if rid is None:
            out[c["seq"]] = (404, "role_not_found", uid, None)
            continue
        out[c["seq"]] = (200, "ok", uid, rid)
        if c["kind"] == "assign_role":
            held.setdefault((uid, rid), c["ts"])
        else:
            held.pop((uid, rid), None)
    return out, held


def grants(base_dir: str):
    users = {u["id"]: u for u in rows(base_dir, "users")}
    perms = {p["id"]: p for p in rows(base_dir, "permissions")}
    held = {(g["user_id"], g["permission_id"]): g["granted_at"] for g in rows(base_dir, "user_permissions")}
    out = {}
    cmds = sorted((c for c in rows(base_dir, "admin_commands")
                   if c["kind"] in ("grant_permission", "revoke_permission")), key=lambda c: c["seq"])
    for c in cmds:
        uid = _account(users, c)
        if c["permission_id"] is not None:
            pid = c["permission_id"] if c["permission_id"] in perms else None
        else:
            ids = [i for i, p in perms.items() if p["resource"] == c["resource"] and p["action"] == c["action"]]
            pid = min(ids) if ids else None
        if uid is None:
            out[c["seq"]] = (404, "user_not_found", None, pid)
        elif pid is None:
            out[c["seq"]] = (404, "permission_not_found", uid, None)
        else:
            out[c["seq"]] = (200, "ok", uid, pid)
            if c["kind"] == "grant_permission":
                held.setdefault((uid, pid), c["ts"])
            else:
                held.pop((uid, pid), None)
    return out, held


def lifecycle(base_dir: str):
    users = {u["id"]: dict(u) for u in rows(base_dir, "users")}
    sessions = {s["id"]: dict(s) for s in rows(base_dir, "sessions")}
    out = {}
    cmds = sorted((c for c in rows(base_dir, "account_commands")
                   if c["kind"] in ("deactivate", "delete_account", "reactivate", "purge")), key=lambda c: c["seq"])
    for c in cmds:
        uid = c["user_id"]
        if uid not in users:
            out[c["seq"]] = (404, "not_found", 0)
            continue
        changed = 0
        if c["kind"] == "purge":
            del users[uid]
            sessions = {k: s for k, s in sessions.items() if s["user_id"] != uid}
        else:
            users[uid]["is_active"] = c["kind"] == "reactivate"
            users[uid]["updated_at"] = c["ts"]
            if c["kind"] == "delete_account":
                for s in sessions.values():
                    if s["user_id"] == uid and s["is_valid"] is True:
                        s["is_valid"] = False
                        changed += 1
        out[c["seq"]] = (200, "ok", changed)
    return out, users, sessions


def strip(s):
    return None if s is None else s.strip()


def name_ok(s, n=100):
    return s is not None and 1 <= len(s) <= n and s.strip() != ""


def email_ok(e):
    if e is None or e.count("@") != 1 or re.search(r"\s", e):
        return False
    local, domain = e.split("@")
    labels = domain.split(".")
    return bool(local) and len(labels) >= 2 and all(re.fullmatch(r"[\w-]+", x) and "_" not in x for x in labels)


def norm_email(e):
    local, domain = e.split("@")
    return local + "@" + domain.lower()


def password_ok(p):
    return (p is not None and 8 <= len(p) <= 128 and re.search(r"[A-Za-z]", p) is not None
            and any(ch.isdecimal() for ch in p))


def registrations(base_dir: str):
    taken = {u["email"] for u in rows(base_dir, "users")}
    out = {}
    for c in sorted((c for c in rows(base_dir, "account_commands") if c["kind"] == "register"), key=lambda c: c["seq"]):
        valid = (name_ok(c["first_name"]) and name_ok(c["last_name"])
                 and (c["middle_name"] is None or name_ok(c["middle_name"]))
                 and email_ok(c["email"]) and password_ok(c["password"]) and c["password_confirm"] == c["password"])
        if not valid:
            out[c["seq"]] = (422, "invalid")
        elif norm_email(c["email"]) in taken:
            out[c["seq"]] = (409, "email_taken")
        else:
            taken.add(norm_email(c["email"]))
            out[c["seq"]] = (201, "created")
    return out


def profile_updates(base_dir: str):
    users = {u["id"]: dict(u) for u in rows(base_dir, "users")}
    out = {}
    for c in sorted((c for c in rows(base_dir, "account_commands") if c["kind"] == "update_profile"),
                    key=lambda c: c["seq"]):
        checks = [c[f] is None or name_ok(c[f]) for f in ("first_name", "last_name", "middle_name")]
        checks += [c["email"] is None or email_ok(c["email"]), c["password"] is None or password_ok(c["password"])]
        if not all(checks):
            out[c["seq"]] = (422, "invalid")
            continue
        if c["user_id"] not in users:
            out[c["seq"]] = (404, "not_found")
            continue
        new_email = norm_email(c["email"]) if c["email"] is not None else None
        if new_email is not None and any(u["email"] == new_email and k != c["user_id"] for k, u in users.items()):
            out[c["seq"]] = (409, "email_taken")
            continue
        u = users[c["user_id"]]
        changed = False
        digest = None
        if c["password"] is not None:
            digest = "sha256$" + hashlib.sha256(f"{c['user_id']}:{c['password']}".encode()).hexdigest()
        for f, v in (("first_name", strip(c["first_name"])), ("last_name", strip(c["last_name"])),
                     ("middle_name", strip(c["middle_name"])), ("email", new_email), ("password_hash", digest)):
            if v is not None and u[f] != v:
                u[f] = v
                changed = True
        if changed:
            u["updated_at"] = c["ts"]
        out[c["seq"]] = (200, "updated")
    return out, users


def account_log(base_dir: str):
    """All account commands one by one: outcomes, users by id, emails of new accounts, and the other tables."""
    users = {u["id"]: dict(u) for u in rows(base_dir, "users")}
    sessions = {s["id"]: dict(s) for s in rows(base_dir, "sessions")}
    purged, fresh, out = set(), {}, {}

    def taken(email, own=None):
        return email in fresh or any(u["email"] == email and k != own for k, u in users.items())

    for c in sorted(rows(base_dir, "account_commands"), key=lambda c: c["seq"]):
        seq, uid, kind = c["seq"], c["user_id"], c["kind"]
        email = norm_email(c["email"]) if email_ok(c["email"]) else None
        names = [c[f] for f in ("first_name", "last_name", "middle_name")]
        if kind == "register":
            good = (all(name_ok(n) for n in names[:2]) and (names[2] is None or name_ok(names[2])) and email
                    and password_ok(c["password"]) and c["password"] == c["password_confirm"])
            if not good:
                out[seq] = (422, "invalid", 0)
            elif taken(email):
                out[seq] = (409, "email_taken", 0)
            else:
                fresh[email] = c["ts"]
                out[seq] = (201, "created", 0)
        elif kind == "update_profile":
            if (any(n is not None and not name_ok(n) for n in names) or (c["email"] is not None and not email)
                    or (c["password"] is not None and not password_ok(c["password"]))):
                out[seq] = (422, "invalid", 0)
            elif uid not in users:
                out[seq] = (404, "not_found", 0)
            elif email and taken(email, uid):
                out[seq] = (409, "email_taken", 0)
            else:
                new = dict(zip(("first_name", "last_name", "middle_name"), map(strip, names))) | {"email": email}
                if c["password"] is not None:
                    new["password_hash"] = "sha256$" + hashlib.sha256(f"{uid}:{c['password']}".encode()).hexdigest()
                new = {f: v for f, v in new.items() if v is not None and v != users[uid][f]}
                users[uid].update(new | ({"updated_at": c["ts"]} if new else {}))
                out[seq] = (200, "updated", 0)
        elif uid not in users:
            out[seq] = (404, "not_found", 0)
        elif kind == "purge":
            del users[uid]
            purged.add(uid)
            out[seq] = (200, "ok", 0)
        else:
            users[uid].update(is_active=kind == "reactivate", updated_at=c["ts"])
            ended = [s for s in sessions.values() if kind == "delete_account" and s["user_id"] == uid and s["is_valid"]]
            for s in ended:
                s["is_valid"] = False
            out[seq] = (200, "ok", len(ended))
    sessions = {k: s["is_valid"] for k, s in sessions.items() if s["user_id"] not in purged}
    return out, users, fresh, sessions, purged


def by_seq(command):
    return command["seq"]


def permission_catalog(base_dir: str, order=by_seq):
    perms = {p["id"]: (p["resource"], p["action"]) for p in rows(base_dir, "permissions")}
    out = {}
    for c in sorted((c for c in rows(base_dir, "admin_commands")
                     if c["kind"] in ("create_permission", "delete_permission")), key=order):
        if c["kind"] == "delete_permission":
            if c["permission_id"] in perms:
                del perms[c["permission_id"]]
                out[c["seq"]] = (200, "deleted")
            else:
                out[c["seq"]] = (404, "not_found")
            continue
        res, act = c["resource"], c["action"]
        act_n = act.strip().lower() if act is not None else None
        ok = (name_ok(res) and name_ok(act, 50) and act_n in ("create", "read", "update", "delete")
              and (c["description"] is None or len(c["description"]) <= 500))
        if not ok:
            out[c["seq"]] = (422, "invalid")
        elif (res.strip(), act_n) in perms.values():
            out[c["seq"]] = (409, "exists")
        else:
            perms[-c["seq"]] = (res.strip(), act_n)
            out[c["seq"]] = (201, "created")
    return out


def role_definitions(base_dir: str, order=by_seq):
    roles = {r["id"]: r["name"] for r in rows(base_dir, "roles")}
    out = {}
    edits = ("add_role_permissions", "remove_role_permissions", "set_role_permissions")
    for c in sorted((c for c in rows(base_dir, "admin_commands")
                     if c["kind"] in ("create_role", "update_role", "delete_role") + edits), key=order):
        k = c["kind"]
        if k == "create_role":
            ids = c["permission_ids"] or []
            ok = (name_ok(c["name"]) and (c["description"] is None or len(c["description"]) <= 500)
                  and all(i is not None and i > 0 for i in ids))
            if not ok:
                out[c["seq"]] = (422, "invalid")
            elif c["name"].strip() in roles.values():
                out[c["seq"]] = (409, "exists")
            else:
                roles[-c["seq"]] = c["name"].strip()
                out[c["seq"]] = (201, "created")
            continue
        if c["role_id"] not in roles:
            out[c["seq"]] = (404, "not_found")
            continue
        if k in edits and (c["permission_ids"] is None or not all(i is not None and i > 0 for i in c["permission_ids"])):
            out[c["seq"]] = (422, "invalid")
            continue
        if k == "delete_role":
            del roles[c["role_id"]]
            out[c["seq"]] = (200, "deleted")
        elif k == "update_role" and c["name"] is not None:
            new = c["name"].strip()
            if any(n == new and i != c["role_id"] for i, n in roles.items()):
                out[c["seq"]] = (409, "exists")
            else:
                roles[c["role_id"]] = new
                out[c["seq"]] = (200, "updated")
        else:
            out[c["seq"]] = (200, "updated")
    return out


def sign(sub: int, issued: int) -> str:
    def enc(b: bytes) -> str:
        return base64.urlsafe_b64encode(b).rstrip(b"=").decode()
    head = enc(b'{"alg":"HS256","typ":"JWT"}')
    body = enc(f'{{"sub":"{sub}","iat":{issued},"exp":{issued + 1800},"type":"access"}}'.encode())
    mac = hmac.new(KEY.encode(), f"{head}.{body}".encode(), hashlib.sha256).digest()
    return f"{head}.{body}.{enc(mac)}"


def digest(token):
    return None if token is None else hashlib.sha256(token.encode()).hexdigest()


def session_events(base_dir: str):
    users = {u["id"]: u for u in rows(base_dir, "users")}
    by_email = {}
    for u in users.values():
        by_email.setdefault(u["email"], u)
    sessions = {s["token_hash"]: dict(s) for s in rows(base_dir, "sessions")}
    deleted = set()
    seen = {}
    for e in rows(base_dir, "auth_events"):
        seen.setdefault(e["event_id"], e)
    for e in sorted(seen.values(), key=lambda e: (e["ts"], e["event_id"])):
        k, ts = e["kind"], e["ts"]
        new = None
        if k == "login":
            u = by_email.get(e["email"])
            if u and u["is_active"] is True and u["id"] not in deleted and e["password_ok"] is True:
                new = (u["id"], digest(e["token"]))
        elif k == "refresh":
            verdict, uid = audit(e["token"], ts, "refresh")
            if verdict == "ok" and uid in users and users[uid]["is_active"] is True and uid not in deleted:
                secs = int((ts - dt.datetime(1970, 1, 1)).total_seconds() // 1)
                new = (uid, digest(sign(uid, secs)))
        elif k == "logout":
            d = digest(e["token"])
            if d in sessions:
                sessions[d]["is_valid"] = False
        elif k == "account_deleted":
            deleted.add(e["user_id"])
            for s in sessions.values():
                if s["user_id"] == e["user_id"]:
                    s["is_valid"] = False
        if new and new[1] is not None and new[1] not in sessions:
            sessions[new[1]] = {"user_id": new[0], "token_hash": new[1], "created_at": ts,
                                "expires_at": ts + dt.timedelta(minutes=30), "is_valid": True}
    return sessions


def session_event_outcomes(base_dir: str):
    """What each authentication event did: (kind, outcome, number of sessions it ended)."""
    users = {u["id"]: u for u in rows(base_dir, "users")}
    by_email = {}
    for u in users.values():
        by_email.setdefault(u["email"], u)
    sessions = {s["token_hash"]: dict(s) for s in rows(base_dir, "sessions")}
    deleted, out = set(), {}
    seen = {}
    for e in rows(base_dir, "auth_events"):
        seen.setdefault(e["event_id"], e)
    for e in sorted(seen.values(), key=lambda e: (e["ts"], e["event_id"])):
        k, ts, owner, said = e["kind"], e["ts"], None, "applied"
        token, ended = digest(e["token"]), []
        if k == "login":
            owner = by_email.get(e["email"])
            if owner is None:
                said = "invalid_credentials"
            elif owner["is_active"] is not True or owner["id"] in deleted:
                said = "account_inactive"
            elif e["password_ok"] is not True:
                said = "invalid_credentials"
        elif k == "refresh":
            verdict, uid = audit(e["token"], ts, "refresh")
            owner = users.get(uid)
            if verdict != "ok":
                said = "invalid_token"
            elif owner is None:
                said = "user_not_found"
            elif owner["is_active"] is not True or uid in deleted:
                said = "user_inactive"
            else:
                token = digest(sign(uid, int((ts - dt.datetime(1970, 1, 1)).total_seconds() // 1)))
        elif k == "logout":
            ended = [sessions[token]] if token in sessions else []
            said = "applied" if ended else "unknown_session"
        else:
            deleted.add(e["user_id"])
            ended = [s for s in sessions.values() if s["user_id"] == e["user_id"]]
        if k in ("login", "refresh") and said == "applied":
            if token is None:
                said = "missing_token"
            elif token in sessions:
                said = "duplicate_digest"
            else:
                sessions[token] = {"user_id": owner["id"], "is_valid": True}
        out[e["event_id"]] = (k, said, sum(s["is_valid"] is True for s in ended))
        for s in ended:
            s["is_valid"] = False
    return out


def logins(base_dir: str):
    users = {}
    for u in rows(base_dir, "users"):
        users.setdefault(u["email"], u)
    stored = {s["token_hash"] for s in rows(base_dir, "sessions")}
    seen = {}
    for e in rows(base_dir, "auth_events"):
        if e["kind"] == "login":
            seen.setdefault(e["event_id"], e)
    out = {}
    for e in sorted(seen.values(), key=lambda e: (e["ts"], e["event_id"])):
        u = users.get(e["email"]) if e["email"] is not None else None
        if u is None:
            out[e["event_id"]] = (401, "invalid_credentials", None)
        elif u["is_active"] is not True:
            out[e["event_id"]] = (401, "account_inactive", u["id"])
        elif e["password_ok"] is not True:
            out[e["event_id"]] = (401, "invalid_credentials", u["id"])
        else:
            d = digest(e["token"])
            if d is None or d in stored:
                out[e["event_id"]] = (409, "duplicate_token", u["id"])
            else:
                stored.add(d)
                out[e["event_id"]] = (200, "ok", u["id"])
    return out


def admin_log(base_dir: str, order=by_seq, watch=None):
    """The whole administrative log applied command by command; new ids are -seq placeholders.

    ``watch`` is called before each command, and after the last one with None, with the state at that point.
    """
    users = {u["id"]: u for u in rows(base_dir, "users")}
    perms = {p["id"]: (p["resource"], p["action"]) for p in rows(base_dir, "permissions")}
    roles = {r["id"]: r["name"] for r in rows(base_dir, "roles")}
    links = {(x["role_id"], x["permission_id"]) for x in rows(base_dir, "role_permissions")}
    members = {(m["user_id"], m["role_id"]): m["assigned_at"] for m in rows(base_dir, "user_roles")}
    grants_ = {(g["user_id"], g["permission_id"]): g["granted_at"] for g in rows(base_dir, "user_permissions")}
    catalog_out = permission_catalog(base_dir, order)
    role_out = role_definitions(base_dir, order)
    out = {}
    for c in [*sorted(rows(base_dir, "admin_commands"), key=order), None]:
        if watch:
            watch(c, users, perms, roles, links, members, grants_)
        if c is None:
            break
        k, seq = c["kind"], c["seq"]
        if k in ("create_permission", "delete_permission"):
            out[seq] = catalog_out[seq]
            if out[seq][1] == "created":
                perms[-seq] = (c["resource"].strip(), c["action"].strip().lower())
            elif out[seq][1] == "deleted":
                pid = c["permission_id"]
                del perms[pid]
                links = {x for x in links if x[1] != pid}
                grants_ = {x: v for x, v in grants_.items() if x[1] != pid}
        elif k in ("create_role", "update_role", "delete_role", "add_role_permissions",
                   "remove_role_permissions", "set_role_permissions"):
            out[seq] = role_out[seq]
            if out[seq][0] >= 400:
                continue
            rid = c["role_id"]
            known = {i for i in (c["permission_ids"] or []) if i is not None and i > 0 and i in perms}
            if k == "create_role":
                roles[-seq] = c["name"].strip()
                links |= {(-seq, i) for i in known}
            elif k == "update_role" and c["name"] is not None:
                roles[rid] = c["name"].strip()
            elif k == "delete_role":
                del roles[rid]
                links = {x for x in links if x[0] != rid}
                members = {x: v for x, v in members.items() if x[1] != rid}
            elif k == "add_role_permissions":
                links |= {(rid, i) for i in known}
            elif k == "remove_role_permissions":
                links -= {(rid, i) for i in known}
            elif k == "set_role_permissions":
                links = {x for x in links if x[0] != rid} | {(rid, i) for i in known}
        elif k in ("assign_role", "revoke_role"):
            uid = _account(users, c)
            if c["role_id"] is not None:
                rid = c["role_id"] if c["role_id"] in roles else None
            else:
                named = [i for i, n in roles.items() if n == c["role_name"]]
                rid = named[0] if named else None
            if uid is None:
                out[seq] = (404, "user_not_found")
            elif rid is None:
                out[seq] = (404, "role_not_found")
            else:
                out[seq] = (200, "ok")
                if k == "assign_role":
                    members.setdefault((uid, rid), c["ts"])
                else:
                    members.pop((uid, rid), None)
        elif k in ("grant_permission", "revoke_permission"):
            uid = _account(users, c)
            if c["permission_id"] is not None:
                pid = c["permission_id"] if c["permission_id"] in perms else None
            else:
                ids = [i for i, p in perms.items() if p == (c["resource"], c["action"])]
                pid = min(ids) if ids else None
            if uid is None:
                out[seq] = (404, "user_not_found")
            elif pid is None:
                out[seq] = (404, "permission_not_found")
            else:
                out[seq] = (200, "ok")
                if k == "grant_permission":
                    grants_.setdefault((uid, pid), c["ts"])
                else:
                    grants_.pop((uid, pid), None)
    return out, members, grants_, links
